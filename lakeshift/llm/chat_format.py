"""Chat records of different layouts turned into one training format with a loss mask.

Chat data comes as prompt and completion, as instruction, input and output, or as lists of messages
under various names. The schema fingerprint of a record, a hash of the nested field paths it fills,
selects a declarative mapping that gives its turns. The turns are then written with control strings
around them; control strings inside a text are escaped in a way that can be undone.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
#: What follows the first character of the control strings of common chat formats.
CONTROL = r"(?=\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Where the turns of a record are. `turns` has (role, path) pairs for single texts; `messages`
    has the paths of a list, its roles and its texts. Paths in `optional` may be missing."""

    turns: tuple[tuple[str, str], ...] = ()
    messages: tuple[str, str, str] | None = None
    optional: tuple[str, ...] = ()

    def fingerprints(self) -> list[str]:
        """The field paths, before hashing, of every kind of record of this layout."""
        needed = [f"{self.messages[0]}.{x}" for x in self.messages[1:]] if self.messages else []
        needed += [path for _, path in self.turns if path not in self.optional]
        some = [c for n in range(len(self.optional) + 1) for c in combinations(self.optional, n)]
        return ["|".join(sorted([*needed, *more])) for more in some]


LAYOUTS = {
    "messages": Layout(messages=("messages", "role", "content")),
    "conversations": Layout(messages=("conversations", "from", "value")),
    "prompt": Layout(turns=(("system", "system"), ("user", "prompt"), ("assistant", "completion")), optional=("system",)),
    "instruction": Layout(turns=(("system", "instruction"), ("user", "input"), ("assistant", "output")), optional=("input",)),
}


def _paths(schema: T.StructType, skip: str) -> dict[str, str]:
    """Nested field paths of a record's columns, each with the column whose presence decides."""
    out = {}
    for field in schema:
        kind = field.dataType.elementType if isinstance(field.dataType, T.ArrayType) else None
        for inner in kind.names if isinstance(kind, T.StructType) else [None]:
            out[f"{field.name}.{inner}" if inner else field.name] = field.name
    return {path: name for path, name in out.items() if name != skip}


def fingerprint(records: DataFrame, key: str) -> Column:
    """Hash of the sorted nested field paths that a record fills."""
    filled = [F.when(F.col(f"`{name}`").isNotNull(), F.lit(path)) for path, name in sorted(_paths(records.schema, key).items())]
    return F.xxhash64(F.array_join(F.array(*filled, F.lit(None).cast("string")), "|"))


def canonical_turns(records: DataFrame, key: str, layouts: dict[str, Layout] = LAYOUTS) -> DataFrame:
    """`key`, layout and turns (role, text) of each record.

    A NULL role or text becomes an empty string. Only the columns that the layouts name take part;
    a record that fits none of them has a NULL layout and no turns.
    """
    named = {p.split(".")[0] for x in layouts.values() for f in x.fingerprints() for p in f.split("|")}
    records = records.select(key, *[f"`{c}`" for c in records.columns if c in named and c != key])
    known = set(_paths(records.schema, key))
    text = lambda value: F.coalesce(value.cast("string"), F.lit(""))
    layout, turns = F.lit(None).cast("string"), F.array().cast(TURNS)
    for name, at in layouts.items():
        prints = [f for f in at.fingerprints() if known.issuperset(f.split("|"))]
        if not prints:
            continue
        if at.messages:
            of, role, content = at.messages
            found = F.transform(F.col(of), lambda m: F.struct(text(m[role]).alias("role"), text(m[content]).alias("text")))
        else:
            found = F.filter(F.array(*[F.when(F.col(path).isNotNull(), F.struct(F.lit(role).alias("role"), text(F.col(path)).alias("text")))
                                       for role, path in at.turns if path in known]), lambda t: t.isNotNull())
        fits = F.col("_print").isin([F.xxhash64(F.lit(f)) for f in prints])
        layout, turns = F.when(fits, F.lit(name)).otherwise(layout), F.when(fits, found.cast(TURNS)).otherwise(turns)
    return records.withColumn("_print", fingerprint(records, key)).select(key, layout.alias("layout"), turns.alias("turns"))


def escape(text: Column) -> Column:
    """`text` with one more backslash after the first character of every control string."""
    return F.regexp_replace(text, r"([<\[]\\*)" + CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """Undoes `escape`."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + CONTROL, "$1")


def format_turns(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """`turns` with `formatted`, the text to train on, and `loss_mask`.

    The mask has one entry per turn: the characters to skip from the end of the turn before, and the
    characters after them that count for the loss (none unless the role is `learn_from`).
    """
    head = lambda t: F.concat(F.lit(BEGIN), F.url_encode(t["role"]), F.lit("\n"))
    pieces = F.transform("turns", lambda t: F.struct(head(t).alias("head"), escape(t["text"]).alias("text"),
                                                     (t["role"] == learn_from).alias("learn")))
    return (turns.withColumn("_pieces", pieces)
            .withColumn("formatted", F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["text"], F.lit(END))), ""))
            .withColumn("loss_mask", F.transform("_pieces", lambda p: F.struct(
                F.char_length(p["head"]).alias("skip"), F.when(p["learn"], F.char_length(p["text"])).otherwise(0).alias("learn"))))
            .drop("_pieces"))


def read_back(formatted: DataFrame) -> DataFrame:
    """`formatted` with the turns and the text under the loss mask (`loss_text`), both read from the
    formatted text and unescaped."""
    pieces = F.split("formatted", r"<\|im_end\|>\n")
    pieces = F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    turn = lambda p: F.struct(
        F.url_decode(F.substring_index(F.substring(p, len(BEGIN) + 1, 2**31 - 1), "\n", 1)).alias("role"),
        unescape(F.substring(p, F.instr(p, "\n") + 1, F.lit(2**31 - 1))).alias("text"))
    under = F.zip_with("_pieces", "loss_mask", lambda p, m: unescape(F.substring(p, m["skip"] + 1, m["learn"])))
    return (formatted.withColumn("_pieces", pieces).withColumn("turns", F.transform("_pieces", turn))
            .withColumn("loss_text", F.array_join(under, "")).drop("_pieces"))


def format_chats(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """Formatted chats with digests of what can be read back from them.

    Columns: `key`, n_turns, turns_sha256 (role and text of every turn, each followed by a line
    feed), loss_chars and loss_sha256 (the text under the loss mask), formatted_chars, layout,
    formatted and loss_mask. Repeated records give repeated rows.
    """
    back = read_back(format_turns(canonical_turns(records, key)).select(key, "layout", "formatted", "loss_mask"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        key, F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "layout", "formatted", "loss_mask")
