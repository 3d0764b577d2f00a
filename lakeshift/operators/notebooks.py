"""Notebook corpus: split exported notebooks into cells and lines, find migration-sensitive
constructs, and rewrite sources.

A notebook is one row of ``(path, content)``. Cell splitting, line handling, site detection and
rewrites are higher-order functions over that row's arrays, so they run where the row already
is: no shuffle, no Python, and the work for a notebook stays bounded by its own size. Only
outputs that are *per line* or *per cell* are exploded, and only cross-notebook results
(distinct names, joins with a mapping) shuffle.

Nested form used throughout (``nested_cells``)::

    path, format, cells: array<struct<cell_index int, language string, lines array<string>>>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.json_text import one_json_value
from lakeshift.operators.relational import explode_rows

# File extensions of notebook and script sources (compared ignoring case).
SOURCE_EXTENSIONS = ["py", "ipynb", "sql", "scala", "r"]
# Separator line between cells of a source export, and its first (header) line.
CELL_SEPARATOR = "# COMMAND ----------"
NOTEBOOK_HEADER = "# Notebook source"
# Prefix of lines that hold another language's cell in a source export.
MAGIC_PREFIX = "# MAGIC "
MAGIC_BARE = "# MAGIC"
# Line breaks a source may use.
LINE_BREAK = r"\r\n|\r|\n"
# White space as Python's str.strip sees it.
_WS = r"[\s\x1c-\x1f]"
# The session setting that turns ANSI mode off when set to false, and the cell that sets it.
ANSI_FLAG_CELL = 'spark.conf.set("spark.sql.ansi.enabled", "false")'

_CELL_TYPE = "array<struct<cell_index:int,language:string,lines:array<string>>>"


# ---------------------------------------------------------------------------------------------
# Text helpers (column expressions)


def strip(c: Column) -> Column:
    """Remove white space at both ends (Unicode-aware)."""
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+$", "")


def split_lines(text: Column) -> Column:
    """Split at ``\\n``, ``\\r\\n`` or ``\\r``; a final break adds no empty line; '' has none."""
    parts = F.split(text, LINE_BREAK, -1)
    return F.when(F.try_element_at(parts, F.lit(-1)) == "", F.slice(parts, 1, F.size(parts) - 1)) \
        .otherwise(parts)


def is_magic(raw: Column) -> Column:
    """The line carries another language's cell content behind the magic prefix."""
    return raw.startswith(MAGIC_PREFIX) | raw.rlike(rf"(?U)^# MAGIC{_WS}*$")


def logical(raw: Column) -> Column:
    """A line's analysable text: without the ``# MAGIC `` prefix; '' for a bare ``# MAGIC``."""
    return (F.when(raw.startswith(MAGIC_PREFIX), F.substring(raw, len(MAGIC_PREFIX) + 1, 1 << 30))
            .when(raw.rlike(rf"(?U)^# MAGIC{_WS}*$"), F.lit(""))
            .otherwise(raw))


def physical(new_logical: Column, was_magic: Column) -> Column:
    """Re-wrap edited logical text into its physical line."""
    return (F.when(~was_magic, new_logical)
            .when(new_logical == "", F.lit(MAGIC_BARE))
            .otherwise(F.concat(F.lit(MAGIC_PREFIX), new_logical)))


def is_code_line(language: Column, raw: Column, text: Column | None = None) -> Column:
    """A non-blank line of a non-md cell that is not a magic command or a comment.

    ``text`` may pass the line's logical text when it is already computed.
    """
    s = strip(logical(raw) if text is None else text)
    comment = F.when(language == "sql", s.startswith("--")).otherwise(s.startswith("#"))
    return (language != "md") & (s != "") & ~s.startswith("%") & ~comment


def has_md_line(raw: Column) -> Column:
    """The line starts a markdown cell."""
    return strip(logical(raw)).startswith("%md")


# ---------------------------------------------------------------------------------------------
# Sources and cells


def notebook_sources(notebooks: DataFrame) -> DataFrame:
    """Notebook and script sources, one row per path, with their lower-cased ``format``.

    A path listed with different contents keeps the greatest content.
    """
    ext = r"(?i)\.(" + "|".join(SOURCE_EXTENSIONS) + r")$"
    src = notebooks.filter(F.col("path").rlike(ext))
    one = src.groupBy("path").agg(F.max("content").alias("content"))
    return one.select("path", "content",
                      F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1)).alias("format"))


def _language_of(lines: Column) -> Column:
    """Language of an export cell: the first non-blank logical line other than the header, if
    it is a %sql, %md, %scala, %r or %python magic as a whole word; otherwise python."""
    texts = F.filter(F.transform(lines, lambda l: strip(logical(l))),
                     lambda s: (s != "") & (s != NOTEBOOK_HEADER))
    first = F.try_element_at(texts, F.lit(1))
    lang = F.regexp_extract(first, r"(?U)^%(sql|md|scala|r|python)\b", 1)
    return F.when(first.isNull() | (lang == ""), F.lit("python")).otherwise(lang)


def _export_chunks(lines: Column, seps: Column) -> Column:
    """Cells of a source export: chunks between separator lines, separators dropped.

    ``seps`` holds the 0-based positions of the separator lines; both arguments should be plain
    column references so they are evaluated once per row.
    """
    n = F.size(lines)
    k = F.size(seps)

    def chunk(j: Column) -> Column:
        start = F.when(j == 0, F.lit(0)).otherwise(F.try_element_at(seps, j) + 1)
        end = F.when(j == k, n).otherwise(F.try_element_at(seps, j + 1))
        return F.struct(j.cast("int").alias("cell_index"), F.lit("python").alias("language"),
                        F.slice(lines, start + 1, end - start).alias("lines"))

    return F.transform(F.sequence(F.lit(0), k), chunk)


def _drop_final_empty(parts: Column) -> Column:
    return F.when(F.try_element_at(parts, F.lit(-1)) == "", F.slice(parts, 1, F.size(parts) - 1)) \
        .otherwise(parts)


def _ipynb_language(lines: Column) -> Column:
    first = F.try_element_at(lines, F.lit(1))
    return F.when(F.coalesce(strip(first).startswith("%sql"), F.lit(False)), "sql") \
        .otherwise("python")


def nested_cells(sources: DataFrame) -> DataFrame:
    """One row per source with its ordered cells (see the module docstring).

    Built as a chain of projections so that every intermediate array (lines, separator
    positions, Jupyter cell entries, their texts and lines) is a column computed once per row
    and afterwards only referenced. Jupyter code cells keep their position among all entries;
    invalid JSON gives no cells.
    """
    fmt = F.col("format")
    a = sources.select("path", "format", "content",
                       F.split("content", LINE_BREAK, -1).alias("_parts"))
    b = a.select("path", "format", "content", _drop_final_empty(F.col("_parts")).alias("_lines"),
                 F.when(fmt == "ipynb", F.try_variant_get(one_json_value(F.col("content")), "$.cells",
                                                          "array<variant>")).alias("_entries"))
    seps = F.filter(F.transform("_lines", lambda l, i: F.when(strip(l) == CELL_SEPARATOR, i)),
                    lambda i: i.isNotNull())
    entries = F.transform("_entries", lambda e, i: F.struct(
        i.alias("idx"), F.try_variant_get(e, "$.cell_type", "string").alias("t"),
        F.try_variant_get(e, "$.source", "variant").alias("src")))
    c = b.select("path", "format", "_lines", seps.alias("_seps"), entries.alias("_nb"))

    def text_of(x: Column) -> Column:
        is_list = F.coalesce(F.schema_of_variant(x["src"]).startswith("ARRAY"), F.lit(False))
        joined = F.array_join(F.try_variant_get(x["src"], "$", "array<string>"), "")
        return F.when(is_list, joined).otherwise(F.try_variant_get(x["src"], "$", "string"))

    code = F.transform(F.filter("_nb", lambda x: F.coalesce(x["t"] == "code", F.lit(False))),
                       lambda x: F.struct(x["idx"].alias("idx"), text_of(x).alias("text")))
    d = c.select("path", "format", "_lines", "_seps", code.alias("_nb"))
    split = F.transform("_nb", lambda x: F.struct(
        x["idx"].alias("idx"), F.split(F.coalesce(x["text"], F.lit("")), LINE_BREAK, -1)
        .alias("parts")))
    e = d.select("path", "format", "_lines", "_seps", split.alias("_nb"))
    nb_cells = F.transform("_nb", lambda x: F.struct(
        x["idx"].cast("int").alias("cell_index"), F.lit("python").alias("language"),
        _drop_final_empty(x["parts"]).alias("lines")))
    sql_cell = F.array(F.struct(F.lit(0).alias("cell_index"), F.lit("sql").alias("language"),
                                F.col("_lines").alias("lines")))
    raw_cells = (F.when(fmt == "sql", sql_cell)
                 .when(fmt == "ipynb", F.coalesce(nb_cells, F.array().cast(_CELL_TYPE)))
                 .otherwise(_export_chunks(F.col("_lines"), F.col("_seps")))).cast(_CELL_TYPE)
    f = e.select("path", "format", raw_cells.alias("_cells"))
    cells = F.transform("_cells", lambda x: F.struct(
        x["cell_index"].alias("cell_index"),
        F.when(fmt == "ipynb", _ipynb_language(x["lines"]))
        .when(fmt == "sql", x["language"])
        .otherwise(_language_of(x["lines"])).alias("language"),
        x["lines"].alias("lines")))
    return f.select("path", "format", cells.alias("cells"))


def explode_cells(nested: DataFrame) -> DataFrame:
    """``(path, cell_index, language, lines)``, one row per cell."""
    return explode_rows(nested, "cells", "c", "path", "format") \
        .select("path", "format", "c.cell_index", "c.language", "c.lines")


def explode_lines(cells: DataFrame) -> DataFrame:
    """One row per physical line: position, raw text, logical text and magic flag."""
    x = cells.select("path", "format", "cell_index", "language",
                     F.posexplode("lines").alias("line_in_cell", "raw"))
    raw = F.col("raw")
    return x.select("path", "format", "cell_index", "language",
                    F.col("line_in_cell").cast("int").alias("line_in_cell"), "raw",
                    logical(raw).alias("logical"), is_magic(raw).alias("is_magic"))


def executable_cells(cells: DataFrame) -> DataFrame:
    """Cells with at least one code line and no %md line, with their number of code lines."""
    lang = F.col("language")
    code = F.size(F.filter("lines", lambda l: is_code_line(lang, l)))
    md = F.exists("lines", has_md_line)
    return cells.select("path", "cell_index", "language", code.cast("bigint").alias("code_lines"),
                        md.alias("_md")) \
        .filter((F.col("code_lines") > 0) & ~F.col("_md")).drop("_md")


def code_lines(lines: DataFrame) -> DataFrame:
    """The code lines among exploded lines."""
    return lines.filter(is_code_line(F.col("language"), F.col("raw"), F.col("logical")))


# ---------------------------------------------------------------------------------------------
# Pattern matches with positions


def _total_length(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0), lambda acc, x: acc + F.length(x))


def with_matches(df: DataFrame, text: str, patterns: list[str], prefix: str = "_m") -> DataFrame:
    """Add, per pattern, ``<prefix><i>``: the non-overlapping left-to-right matches of the pattern
    in column ``text`` as ``array<struct<start int, text string>>``, ``start`` being the 0-based
    character offset.

    The i-th match starts after the first i+1 pieces between matches and the i previous
    matches. Pieces and matches are computed once per row in a first projection, and the
    offsets from those columns in a second.
    """
    staged = df.select("*", *[F.split(F.col(text), p, -1).alias(f"{prefix}p{i}")
                              for i, p in enumerate(patterns)],
                       *[F.regexp_extract_all(F.col(text), F.lit(p), 0).alias(f"{prefix}f{i}")
                         for i, p in enumerate(patterns)])

    def offsets(i: int) -> Column:
        pieces, found = F.col(f"{prefix}p{i}"), F.col(f"{prefix}f{i}")
        return F.transform(found, lambda m, j: F.struct(
            (_total_length(F.slice(pieces, 1, j + 1)) + _total_length(F.slice(found, 1, j)))
            .alias("start"), m.alias("text")))

    out = staged.select("*", *[offsets(i).alias(f"{prefix}{i}") for i in range(len(patterns))])
    return out.drop(*[f"{prefix}p{i}" for i in range(len(patterns))],
                    *[f"{prefix}f{i}" for i in range(len(patterns))])


# ANSI-sensitive constructs as (construct, confidence, pattern); all but the last ignore case.
ANSI_PATTERNS = [
    ("EXPLICIT_CAST", "high", r"(?iU)(?<![\w])cast\s*\("),
    ("DATE_PARSE", "high", r"(?iU)\b(to_date|to_timestamp|to_unix_timestamp|unix_timestamp)\s*\("),
    ("INT_DIVISION", "medium", r"(?iU)\bdiv\b"),
    ("INSERT_TYPED", "medium", r"(?iU)\bINSERT\s+(INTO|OVERWRITE)\b"),
    ("IMPLICIT_NUMERIC", "low",
     r"""(?U)['"]\d+(?:\.\d+)?['"]\s*[-+*/]|[-+*/]\s*['"]\d+(?:\.\d+)?['"]"""),
]

# Legacy metastore references: a three-part name (each part optionally back-quoted, spaces
# allowed around the dots) and a USE statement.
METASTORE_PATTERNS = [
    r"(?iU)(?<![\w.`])`?hive_metastore`?\s*\.\s*`?[a-z_]\w*`?\s*\.\s*`?[a-z_]\w*`?",
    r"(?iU)(?<![\w.`])USE\s+`?hive_metastore`?\b",
]


def snippet(text: Column) -> Column:
    """The start of a line, as shown with a site."""
    return F.substring(strip(text), 1, 160)


def _tagged(matches: Column, construct: str, confidence: str) -> Column:
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("column"), F.lit(construct).alias("construct"),
        F.lit(confidence).alias("confidence")))


def ansi_sites(lines: DataFrame) -> DataFrame:
    """One row per match of an ANSI-sensitive construct on a code line."""
    code = code_lines(lines).select("path", "cell_index", "language", "line_in_cell", "logical")
    m = with_matches(code, "logical", [p for _, _, p in ANSI_PATTERNS])
    hits = F.concat(*[_tagged(F.col(f"_m{i}"), c, k) for i, (c, k, _) in enumerate(ANSI_PATTERNS)])
    x = explode_rows(m, hits, "h", "path", "cell_index", "language", "line_in_cell", "logical")
    return x.select("path", "cell_index", "language", "line_in_cell",
                    F.col("h.column").cast("int").alias("column"), "h.construct", "h.confidence",
                    snippet(F.col("logical")).alias("snippet"))


def ansi_site_counts(sites: DataFrame) -> DataFrame:
    """Sites per notebook and construct."""
    return sites.groupBy("path", "construct").agg(F.count(F.lit(1)).alias("sites"))


def metastore_sites(lines: DataFrame) -> DataFrame:
    """Every legacy metastore reference on code lines, with its text and position."""
    code = code_lines(lines).select("path", "cell_index", "line_in_cell", "logical")
    m = with_matches(code, "logical", METASTORE_PATTERNS)
    hits = F.concat(*[F.col(f"_m{i}") for i in range(len(METASTORE_PATTERNS))])
    x = explode_rows(m, hits, "h", "path", "cell_index", "line_in_cell", "logical")
    return x.select("path", "cell_index", "line_in_cell",
                    F.col("h.start").cast("int").alias("column"), F.col("h.text").alias("text"),
                    snippet(F.col("logical")).alias("snippet"))


_FLAG_SETTING = r"(?i)spark\.sql\.ansi\.enabled"
_FALSE_WORD = r"(?iU)\bfalse\b"


def turns_ansi_off(text: Column) -> Column:
    """The code line names the ANSI setting and the word false."""
    return text.rlike(_FLAG_SETTING) & text.rlike(_FALSE_WORD)


def legacy_flag_check(nested: DataFrame) -> DataFrame:
    """Per source: whether a code line turns ANSI mode off (setting name and the word false)."""
    def cell_has(c: Column) -> Column:
        return F.exists(c["lines"], lambda l: is_code_line(c["language"], l)
                        & turns_ansi_off(logical(l)))
    return nested.select("path", F.coalesce(F.exists("cells", cell_has), F.lit(False))
                         .alias("has_flag"))


# ---------------------------------------------------------------------------------------------
# Rewrites


# An explicit cast, not already try_cast; the upper-case form is rewritten first.
_CAST_UPPER = r"(?U)(?<![\w])(CAST)(\s*\()"
_CAST_ANY = r"(?iU)(?<![\w])(cast)(\s*\()"


def try_cast_line(raw: Column) -> tuple[Column, Column]:
    """(rewritten physical line, number of casts rewritten) for one line."""
    text = logical(raw)
    n = F.regexp_count(text, F.lit(_CAST_ANY))
    new = F.regexp_replace(F.regexp_replace(text, _CAST_UPPER, "TRY_$1$2"), _CAST_ANY,
                           "try_$1$2")
    return F.when(n > 0, physical(new, is_magic(raw))).otherwise(raw), n


def join_cells(cells: Column, fmt: Column) -> Column:
    """Serialise cells: lines joined by newlines, cells by the separator line, a final newline
    (SQL scripts: their single cell's lines)."""
    body = F.transform(cells, lambda c: F.array_join(c["lines"], "\n"))
    sep = "\n" + CELL_SEPARATOR + "\n"
    return F.concat(F.when(fmt == "sql", F.array_join(body, "\n"))
                    .otherwise(F.array_join(body, sep)), F.lit("\n"))


def assemble(lines: DataFrame, cells: DataFrame, text: str = "raw") -> DataFrame:
    """Put exploded (possibly edited) lines back together into ``(path, content)``.

    ``cells`` lists every cell (``path, format, cell_index``) so that cells without lines are
    kept; ``text`` names the line column to use. Lines are ordered by their position, cells by
    their index; the result is serialised like a rewritten source. A notebook's lines are
    regrouped within its own path, so a group is never larger than one source file.
    """
    per_cell = lines.groupBy("path", "cell_index").agg(
        F.array_sort(F.collect_list(F.struct("line_in_cell", F.col(text).alias("t"))))
        .alias("_l"))
    c = cells.select("path", "format", "cell_index", "language") \
        .join(per_cell, ["path", "cell_index"], "left")
    c = c.select("path", "format", F.struct(
        F.col("cell_index").alias("cell_index"), F.col("language").alias("language"),
        F.coalesce(F.transform("_l", lambda x: x["t"]), F.array().cast("array<string>"))
        .alias("lines")).alias("cell"))
    per_src = c.groupBy("path", "format").agg(F.array_sort(F.collect_list("cell")).alias("cells"))
    return per_src.select("path", join_cells(F.col("cells"), F.col("format")).alias("content"))


def try_cast_rewrite(nested: DataFrame) -> DataFrame:
    """Every explicit cast of a non-Jupyter source prefixed ``try_`` (``TRY_`` when upper case);
    everything else byte-for-byte; the number of sites per source."""
    src = nested.filter(F.col("format") != "ipynb")

    def line(l: Column) -> Column:
        new, n = try_cast_line(l)
        return F.struct(new.alias("line"), n.cast("bigint").alias("n"))

    staged = src.select("path", "format", F.transform("cells", lambda c: F.struct(
        c["cell_index"].alias("cell_index"), c["language"].alias("language"),
        F.transform(c["lines"], line).alias("r"))).alias("_cells"))
    cells = F.transform("_cells", lambda c: F.struct(
        c["cell_index"].alias("cell_index"), c["language"].alias("language"),
        F.transform(c["r"], lambda x: x["line"]).alias("lines")))
    sites = _sum_field(F.flatten(F.transform("_cells", lambda c: c["r"])), "n")
    return staged.select("path", join_cells(cells, F.col("format")).alias("content"),
                         sites.alias("sites"))


def changed_lines(lines: DataFrame) -> DataFrame:
    """Before and after text of every line the try_cast rewrite changes."""
    src = lines.filter(F.col("format") != "ipynb")
    after, n = try_cast_line(F.col("raw"))
    x = src.select("path", "cell_index", "line_in_cell", F.col("raw").alias("before"),
                   after.alias("after"), n.cast("bigint").alias("sites"))
    return x.filter(F.col("sites") > 0)


def inject_legacy_flag(nested: DataFrame) -> DataFrame:
    """Insert a cell turning ANSI mode off right after each .py notebook's first cell.

    Not idempotent: each application adds one more cell.
    """
    py = nested.filter(F.col("format") == "py")
    flag = F.array(F.struct(F.lit(-1).alias("cell_index"), F.lit("python").alias("language"),
                            F.array(F.lit(ANSI_FLAG_CELL)).alias("lines"))).cast(_CELL_TYPE)
    header = F.array(F.struct(F.lit(0).alias("cell_index"), F.lit("python").alias("language"),
                              F.array(F.lit(NOTEBOOK_HEADER)).alias("lines"))).cast(_CELL_TYPE)
    cells = F.col("cells")
    first = F.when(F.size(cells) > 0, F.slice(cells, 1, 1)).otherwise(header)
    rest = F.when(F.size(cells) > 1, F.slice(cells, 2, F.size(cells))) \
        .otherwise(F.array().cast(_CELL_TYPE))
    new = F.concat(first, flag, rest)
    renumbered = F.transform(new, lambda c, i: F.struct(i.alias("cell_index"),
                                                        c["language"].alias("language"),
                                                        c["lines"].alias("lines")))
    x = py.select("path", "format", renumbered.alias("cells"))
    return x.select("path", join_cells(F.col("cells"), F.col("format")).alias("content"),
                    F.size("cells").cast("int").alias("cells"))


def nested_from_content(df: DataFrame) -> DataFrame:
    """Re-read rewritten ``(path, content)`` rows as nested cells (for repeated application)."""
    src = df.select("path", "content",
                    F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1)).alias("format"))
    return nested_cells(src)


# ---------------------------------------------------------------------------------------------
# Table names: drafts, shadowing, remapping


# A legacy three-part name (not back-quoted) with its database and table.
LEGACY_NAME = r"(?iU)(?<![\w.])hive_metastore\.([a-z_]\w*)\.([a-z_]\w*)"


def _cell_text(c: Column) -> Column:
    return F.array_join(F.transform(c["lines"], logical), "\n")


def _non_md_text(cells: Column) -> Column:
    """Logical text of each non-md cell, as an array (one element per cell)."""
    return F.transform(F.filter(cells, lambda c: c["language"] != "md"), _cell_text)


def legacy_names(nested: DataFrame) -> DataFrame:
    """Per source, the sorted distinct lower-cased legacy names in its non-md cells."""
    found = F.flatten(F.transform(_non_md_text(F.col("cells")), lambda t: F.regexp_extract_all(t, F.lit(LEGACY_NAME), 0)))
    return nested.select("path", F.array_sort(F.array_distinct(F.transform(found, F.lower))).alias("names"))


def mapping_draft(nested: DataFrame, catalog: str | None) -> DataFrame:
    """Distinct lower-cased legacy names in non-md cells (comments included), each mapped to the
    same database and table under ``catalog`` (``TODO`` when unknown)."""
    names = F.flatten(F.transform(_non_md_text(F.col("cells")),
                                  lambda t: F.regexp_extract_all(t, F.lit(LEGACY_NAME), 0)))
    found = explode_rows(nested, F.array_distinct(F.transform(names, F.lower)), "old_name") \
        .distinct()
    tail = F.regexp_replace("old_name", r"^hive_metastore\.", "")
    return found.select("old_name", F.concat(F.lit((catalog or "TODO") + "."), tail)
                        .alias("new_name"))


# Names that shadow tables: CTEs and temporary views.
SHADOW_PATTERNS = [
    r"(?iU)\bwith\s+([a-z_]\w*)\s+as\s*\(",
    r"(?iU),\s*([a-z_]\w*)\s+as\s*\(",
    r"(?iU)(?:create\s+(?:or\s+replace\s+)?(?:global\s+)?temp(?:orary)?\s+view\s+"
    r"|createOrReplaceTempView\s*\(\s*[\"'])([a-z_]\w*)",
]


def shadowed_names(nested: DataFrame) -> DataFrame:
    """Per source, the distinct lower-cased CTE and temporary-view names."""
    texts = _non_md_text(F.col("cells"))
    found = F.flatten(F.transform(texts, lambda t: F.concat(
        *[F.regexp_extract_all(t, F.lit(p), 1) for p in SHADOW_PATTERNS])))
    return explode_rows(nested, F.array_distinct(F.transform(found, F.lower)), "name", "path")


# SQL keywords after which a two-part or bare name is a table reference.
TABLE_KEYWORDS = ["from", "join", "into", "update", "table"]
_KW = r"(\b(?:" + "|".join(TABLE_KEYWORDS) + r")\s+)"


def _regex_literal(name: Column) -> Column:
    return F.regexp_replace(name, r"([\\.\[\]{}()*+?^$|])", r"\\$1")


def _trimmed(mapping: DataFrame) -> DataFrame:
    """The entries ``(old_name, new_name)`` that name a legacy table and a target."""
    names = mapping.select(F.lower(F.trim("old_name")).alias("old_name"), F.trim("new_name").alias("new_name"))
    return names.filter(F.col("old_name").rlike(r"(?U)^hive_metastore\.\w+\.\w+$") & (F.col("new_name") != ""))


def usable_mapping(mapping: DataFrame) -> DataFrame:
    """``(old_name, new_name)`` of every legacy table with exactly one target, once."""
    one = _trimmed(mapping).groupBy("old_name").agg(F.min("new_name").alias("new_name"), F.max("new_name").alias("_last"))
    return one.filter("new_name = _last").drop("_last")


def contradictory_mapping(mapping: DataFrame) -> DataFrame:
    """The entries that give one legacy table different targets; none of them is applied."""
    names = _trimmed(mapping).distinct()
    return names.join(usable_mapping(mapping), "old_name", "left_anti")


def remap_rules(mapping: DataFrame, default_database: str | None = None) -> DataFrame:
    """Rewrite rules for a usable mapping.

    Each entry gives: the three-part name anywhere; the two-part name in quotes or after a
    table keyword; and, when the entry's database is the default database, the bare table name
    after a table keyword. Returns ``(key, kind, rule)`` where ``key`` is the lower-cased dotted
    name that a source must contain for the rule to apply. A rule puts a mark in place of the
    name, and marks become new names at the end, so that no replaced text is replaced again.
    """
    parts = F.split("old_name", r"\.")
    m = mapping.select("old_name", "new_name", parts[1].alias("db"), parts[2].alias("tbl"))
    two = F.concat_ws(".", "db", "tbl")

    def rule(order: int, kind: str, key: Column, before: str, after: str, around: tuple[str, str]) -> Column:
        mark = F.concat(F.lit("\ue000" + kind[0]), F.hex(F.xxhash64("old_name")), F.lit("\ue001"))
        return F.struct(key.alias("key"), F.lit(kind).alias("kind"), F.struct(
            F.length("old_name").alias("len"), F.col("old_name").alias("old"), F.lit(order).alias("ord"),
            F.lit(kind).alias("kind"), F.concat(F.lit("(?iU)" + before), _regex_literal(key), F.lit(after)).alias("pattern"),
            F.concat(F.lit(around[0]), mark, F.lit(around[1])).alias("repl"), mark.alias("mark"),
            F.col("new_name").alias("new")).alias("rule"))

    rules = [rule(0, "fully_qualified", F.col("old_name"), r"(?<![\w.])", r"(?!\w)", ("", "")),
             rule(1, "two_part", two, r"""(['"])""", r"""(['"])""", ("$1", "$2")),
             rule(2, "two_part", two, _KW, r"(?![\w.])", ("$1", ""))]
    if default_database:
        default = default_database.strip().lower().split(".")[-1]
        rules.append(F.when(F.col("db") == default, rule(3, "unqualified", F.col("tbl"), _KW, r"(?![\w.])", ("$1", ""))))
    return m.select(F.explode(F.array(*rules)).alias("r")).filter("r IS NOT NULL").select("r.*")


# A dotted name in code. A table reference is its first three parts or, when shorter, all of it.
_DOTTED = r"(?U)\w+(?:\.\w+)*"


def _line_keys(nested: DataFrame) -> DataFrame:
    """Per source, the distinct lower-cased names that could be table references."""
    texts = F.transform("cells", lambda c: F.array_join(F.transform(c["lines"], logical), "\n"))
    tokens = F.flatten(F.transform(texts, lambda t: F.regexp_extract_all(t, F.lit(_DOTTED), 0)))
    keys = F.transform(tokens, lambda t: F.substring_index(F.lower(t), ".", 3))
    return explode_rows(nested, F.array_distinct(keys), "key", "path")


def rules_per_source(nested: DataFrame, rules: DataFrame, shadowed: DataFrame) -> DataFrame:
    """The rules that can fire in each source, longest old name first.

    Only names that occur in a source are joined to the mapping, so a line is never tried
    against rules whose names it does not contain. Bare-name rules are dropped for names a
    source shadows with a CTE or temporary view.
    """
    hits = _line_keys(nested).join(rules, "key")
    bare = hits.filter(F.col("kind") == "unqualified")
    blocked = bare.join(shadowed.withColumnRenamed("name", "key"), ["path", "key"], "left_semi")
    usable = hits.join(blocked.select("path", "key", "kind"), ["path", "key", "kind"], "left_anti")
    grouped = usable.groupBy("path").agg(F.collect_set("rule").alias("rules"))
    ordered = F.array_sort("rules", lambda a, b: F.when(a["len"] != b["len"], b["len"] - a["len"])
                           .when(a["old"] != b["old"], F.when(a["old"] < b["old"], -1).otherwise(1))
                           .otherwise(a["ord"] - b["ord"]))
    return grouped.select("path", ordered.alias("rules"))


def remapped(nested: DataFrame, mapping: DataFrame, default_database: str | None = None) -> DataFrame:
    """Every source with its legacy table references rewritten: ``path``, ``format``, ``content``
    and ``uses``, the number of references (``refs``) per kind and mapping entry that occurs."""
    rules = remap_rules(usable_mapping(mapping), default_database)
    x = nested.join(rules_per_source(nested, rules, shadowed_names(nested)), "path", "left")

    def marked(raw: Column) -> Column:
        text = F.aggregate("rules", logical(raw), lambda t, r: F.regexp_replace(t, r["pattern"], r["repl"]))
        return F.when(F.col("rules").isNull() | (text == logical(raw)), raw).otherwise(physical(text, is_magic(raw)))

    cells = F.transform("cells", lambda c: F.struct(F.transform(c["lines"], marked).alias("lines")))
    used = F.array_distinct(F.transform("rules", lambda r: F.struct(r["kind"], r["old"], r["new"], r["mark"])))
    y = x.select("path", "format", join_cells(cells, F.col("format")).alias("_marked"), used.alias("_used"))
    refs = lambda u: (F.length("_marked") - F.length(F.replace(F.col("_marked"), u["mark"], F.lit("")))) / F.length(u["mark"])
    uses = F.transform("_used", lambda u: F.struct(u["kind"].alias("kind"), u["old"].alias("old_name"), u["new"].alias("new_name"),
                                                   refs(u).cast("bigint").alias("refs")))
    content = F.aggregate("_used", F.col("_marked"), lambda t, u: F.replace(t, u["mark"], u["new"]))
    return y.select("path", "format", F.coalesce(content, "_marked").alias("content"), F.filter(uses, lambda u: u["refs"] > 0).alias("uses"))


def remap_sources(nested: DataFrame, mapping: DataFrame, default_database: str | None = None) -> DataFrame:
    """Rewritten content of every source (NULL for Jupyter documents), with the rewrites per kind."""
    count = lambda kind: F.coalesce(_sum_field(F.filter("uses", lambda u: u["kind"] == kind), "refs"), F.lit(0)).alias(kind)
    return remapped(nested, mapping, default_database).select(
        "path", F.when(F.col("format") != "ipynb", F.col("content")).alias("content"),
        *[count(k) for k in ("fully_qualified", "two_part", "unqualified")])


def _sum_field(arr: Column, field: str) -> Column:
    return F.aggregate(arr, F.lit(0).cast("bigint"), lambda a, r: a + r[field])


def unmapped_refs(nested: DataFrame, mapping: DataFrame) -> DataFrame:
    """Legacy names in non-md cells without a usable mapping entry: ``path``, ``cell_index``,
    ``name``, ``reference`` (its spelling) and ``refs``, how often the cell holds it."""
    cells = explode_rows(nested, "cells", "c", "path").filter(F.col("c.language") != "md")
    found = cells.select("path", F.col("c.cell_index").alias("cell_index"),
                         F.regexp_extract_all(_cell_text(F.col("c")), F.lit(LEGACY_NAME), 0).alias("_r"))
    refs = explode_rows(found, "_r", "reference", "path", "cell_index") \
        .groupBy("path", "cell_index", F.lower("reference").alias("name"), "reference").agg(F.count(F.lit(1)).alias("refs"))
    return refs.join(usable_mapping(mapping).select(F.col("old_name").alias("name")), "name", "left_anti") \
        .select("path", "cell_index", "name", "reference", "refs")
