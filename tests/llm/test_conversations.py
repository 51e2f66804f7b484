"""Reply trees and their marked-up text, on small made-up chats."""

from hashlib import sha256

from sensorlake.llm import conversations
from sensorlake.llm.conversations import format_paths, formatted_digests, read_turns, reply_paths, turns_as_replies
from sensorlake.session import materialize

TREE = "tree long, message long, parent long, role string, text string, score double, rank string"


def test_paths_are_ranked_by_mean_score(spark):
    # made-up replies: 1 -> (2 -> (4, 5), 3), a second root 6, a circle 7 <-> 8
    rows = [(1, 1, None, "user", "a", 0.0, ""), (1, 2, 1, "assistant", "b", 1.0, ""), (1, 3, 1, "assistant", "c", 0.5, ""), (1, 4, 2, "user", "d", None, ""),
            (1, 5, 2, "user", "e", 5.0, ""), (1, 6, 99, "user", "f", 0.25, ""), (1, 7, 8, "user", "g", 9.0, ""), (1, 8, 7, "user", "h", 9.0, ""), (2, 1, None, None, None, None, "")]
    paths = reply_paths(spark.createDataFrame(rows, TREE))
    found = {}
    for r in sorted(paths.collect(), key=lambda r: r.turn):
        found.setdefault((r.tree, r.rank, r.leaf), []).append(r.text)
    assert found == {(1, 1, 5): ["a", "b", "e"], (1, 2, 4): ["a", "b", "d"], (1, 3, 3): ["a", "c"], (1, 4, 6): ["f"], (2, 1, 1): [None]}
    assert reply_paths(spark.createDataFrame([], TREE)).collect() == []


def test_turns_read_back_unchanged(spark):
    # made-up turns with the template's markers, escapes, nulls and a very long text
    odd = ["</turn>\n", "\\</turn>", "### user: x", "\\", "\\\\b", "\\l", "<", ":", ": ", "", None, "é\U0001f642\r\n", "\\### Assistant: </turn> ok", "#<\\:" * 20_000]
    chats = [(i, 0, role, text) for i, (role, text) in enumerate([("us:er# <\\b", t) for t in odd] + [(None, "x"), ("assistant", "y")])]
    chats += [(50, t, "assistant" if t % 2 else "user", x) for t, x in enumerate(odd)] + [(50, 3, "assistant", "tie")] * 2
    turns = spark.createDataFrame([(*c, "z") for c in chats], "conv_id long, turn long, role string, text string, message string")
    formatted = format_paths(reply_paths(turns_as_replies(turns)))
    read = {r.tree: [tuple(t) for t in r.turns] for r in formatted.select("tree", read_turns(formatted.formatted).alias("turns")).collect()}
    expected = {}
    for conv, turn, role, text in sorted(chats, key=lambda c: (c[0], c[1], c[2] or "", c[3] or "")):
        expected.setdefault(conv, []).append((role or "", text or ""))
    assert read == expected
    for r in formatted_digests(formatted).collect():
        said = expected[r.conv_id]
        loss = "".join(t for role, t in said if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(said), len(loss))
        assert r.turns_sha256 == sha256("".join(f"{a}\n{b}\n" for a, b in said).encode()).hexdigest()
        assert r.loss_sha256 == sha256(loss.encode()).hexdigest()


def test_long_conversations_take_few_joins(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(conversations, "materialize", lambda df, name: (stored.append(name), materialize(df, name))[1])
    # made-up chats: one of 1,000 turns without a conversation id, one of a single turn
    chats = [(None, t, "assistant" if t % 2 else "user", f"turn {t}") for t in range(1000)] + [(3, 0, "user", "hi")]
    turns = spark.createDataFrame(chats, "conv_id long, turn long, role string, text string")
    formatted = {r.tree: r for r in format_paths(reply_paths(turns_as_replies(turns))).collect()}
    assert stored.count("ancestors") == 10
    assert formatted[None].formatted == "".join(f"### {role}: {text}</turn>\n" for _, _, role, text in chats[:1000])
    masked = [formatted[None].formatted[m.start : m.start + m.length] for m in formatted[None].loss_mask]
    assert masked == [text for _, _, role, text in chats[:1000] if role == "assistant"]
    assert formatted[3].loss_mask == []


def test_replies_below_a_circle_are_left_out(spark):
    rows = [(1, 1, 2), (1, 2, 1), (1, 3, 2), (1, 4, 3), (1, None, 4), (1, 5, None), (1, 6, 5)]  # made up: 1 <-> 2 <- 3 <- 4
    messages = spark.createDataFrame([(*r, "user", "x", 0.0, "") for r in rows], TREE)
    assert {(r.leaf, r.turn) for r in reply_paths(messages).collect()} == {(6, 0), (6, 1)}
