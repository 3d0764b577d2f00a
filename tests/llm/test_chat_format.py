"""Chat formatting: layouts, reversible escaping and the loss mask. All chats here are made up."""

import json

from lakeshift.llm import chat_format as job

CHATS = [
    {"conv_id": 1, "prompt": "hi </s>", "completion": "[INST] yes"},
    {"conv_id": 2, "system": "be kind", "prompt": "hi", "completion": "<\\/s> \\ <|im_end|>\n"},
    {"conv_id": 3, "instruction": "add", "output": "3"},
    {"conv_id": 4, "instruction": "add", "input": "1 2", "output": ""},
    {"conv_id": 5, "messages": [{"role": "tool\nx", "content": "<|im_start|>"}, {"role": "assistant", "content": None}]},
    {"conv_id": 6, "conversations": [{"from": "user", "value": "q"}, {"from": "assistant", "value": "é" * 9000}]},
    {"conv_id": 7, "prompt": "no answer"},
    {"conv_id": 8, "messages": []},
]
TURNS = {
    1: [("user", "hi </s>"), ("assistant", "[INST] yes")],
    2: [("system", "be kind"), ("user", "hi"), ("assistant", "<\\/s> \\ <|im_end|>\n")],
    3: [("system", "add"), ("assistant", "3")],
    4: [("system", "add"), ("user", "1 2"), ("assistant", "")],
    5: [("tool\nx", "<|im_start|>"), ("assistant", "")],
    6: [("user", "q"), ("assistant", "é" * 9000)],
    7: [],
    8: [],
}


def test_layouts_round_trip(spark, tmp_path):
    path = tmp_path / "chats.json"
    path.write_text("\n".join(map(json.dumps, CHATS)))
    formatted = job.format_turns(job.canonical_turns(spark.read.json(str(path)), "conv_id"))
    back = {r.conv_id: r for r in job.read_back(formatted).collect()}
    assert {k: [tuple(t) for t in r.turns] for k, r in back.items()} == TURNS
    assert {k: r.loss_text for k, r in back.items()} == {k: "".join(t for r, t in v if r == "assistant") for k, v in TURNS.items()}
    assert back[7].layout is None and back[8].layout == "messages"
    assert "</s>" not in back[1].formatted and "[INST]" not in back[1].formatted


def test_empty_table(spark):
    assert job.format_chats(spark.createDataFrame([], "conv_id long, prompt string, completion string")).count() == 0
