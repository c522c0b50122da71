"""Formatted conversations can be read back exactly, whatever their texts say."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelrank.llm.chat_format import PART_TYPE, escape, format_conversations, read_turns, unescape
from panelrank.llm.queries import conversation_digests

SCHEMA = "conv_id long, turn long, role string, text string"


def test_round_trip_and_loss_mask(spark):
    # Invented turns: control strings of several templates, backslashes, NULLs and a repeated row.
    turns = [
        (1, 1, "assistant", r"a \ b \\ <\| <|end|>\n</s>"),
        (1, 0, "user", "</s>[INST] ok [/INST] <<SYS>>x<</SYS>> <s>"),
        (1, 2, "assistant", "<|turn|>user<|body|> \U0001f600"),
        (2, 0, None, None),
        (2, 0, None, None),
        (3, None, "assistant", ""),
        (None, 0, "user<|body|>", "<|"),
    ]
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(turns, SCHEMA)).collect()}
    assert len(found) == 4
    for conv, r in found.items():
        said = sorted(((t or -1, role or "", text or "") for c, t, role, text in turns if c == conv))
        digest = hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in said).encode()).hexdigest()
        loss = "".join(text for _, role, text in said if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(said), digest)
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_escape_is_reversible(spark):
    alphabet = st.lists(st.sampled_from(["\\", "<", "|", "/", "s", ">", "[", "INST]", "<<", "SYS>>", "$1", "end"]), max_size=12)
    texts = []

    @given(alphabet.map("".join))
    def collect(text):
        texts.append(text)

    collect()
    frame = spark.createDataFrame([(t,) for t in texts], "text string").select("text", escape(F.col("text")).alias("escaped"))
    assert frame.where(unescape(F.col("escaped")) != F.col("text")).count() == 0
    assert frame.where(r"escaped rlike '<\\||</?s>|\\[/?INST\\]|<</?SYS>>'").count() == 0


def test_media_parts_become_placeholders(spark):
    parts = [("text", "look: ", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", None), ("other", "x", None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{PART_TYPE}>")
    row = format_conversations(turns).select("*", read_turns(F.col("formatted")).alias("read")).first()
    assert [tuple(a) for a in row.attachments] == [(0, "image", "a.png", 512), (0, "audio", "b.wav", 25)]
    assert row.formatted == "<|turn|>user<|body|>look: <|image|><|audio|><|end|>"
    assert row.loss_spans == []


def test_empty_table(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
