"""Chat formatting read back against the turns that went in. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

from strata.llm.chat_format import Template, format_conversations, formatted_contents

SCHEMA = "conv_id long, turn long, role string, text string, turns string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_of_texts_full_of_control_strings(spark):
    rng = random.Random(2)
    bits = [*Template().controls, "\\", "\\\\", "<", "|", "/", "[", "\n", " ok ", "é", "|im_end|>", "$1", "<|"]
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 5)):
            role = rng.choice(["user", "assistant", "system", None, "a<|im_sep|>b\\"])
            text = rng.choice([None, "", "".join(rng.choices(bits, k=rng.randint(1, 12)))])
            rows.append((conv, turn, role, text, "x"))
    rows.append((98, 0, "assistant", "é</s>\\" * 30_000, "x"))
    got = {r.conv_id: r for r in formatted_contents(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert len(got) == len({r[0] for r in rows})
    for conv, r in got.items():
        turns = [(role or "", text or "") for c, _, role, text, _ in rows if c == conv]
        trained = "".join(t for role, t in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == sha("".join(f"{role}\n{t}\n" for role, t in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(trained), sha(trained))


def test_order_of_roles_segments_and_odd_rows(spark):
    def conversation(conv, *roles):
        return [(conv, i, role, "hi", None) for i, role in enumerate(roles)]

    rows = (conversation(1, "user", "assistant") + conversation(2, "system", "user", "assistant", "user", "assistant")
            + conversation(3, "assistant", "user") + conversation(4, "user", "user", "assistant")
            + conversation(5, "user") + conversation(6, None, "assistant") + conversation(None, "user", "assistant")
            + [(7, 1, "assistant", "b", None), (7, 0, "user", "a", None), (7, 0, "user", "a", None)])
    got = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {c for c, r in got.items() if r.in_order} == {1, 2, None}
    assert got[1].formatted == "<|im_start|>user<|im_sep|>hi<|im_end|><|im_start|>assistant<|im_sep|>hi<|im_end|>"
    assert [s.text for s in got[7].segments if s.loss] == ["b"]
    assert got[7].formatted.count("<|im_start|>user") == 2
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
