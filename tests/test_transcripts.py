from pyspark.sql import functions as F

from parlance.operators import transcripts as T
from parlance.sources import read_table
from tests import plain


def _messages(spark, root):
    return read_table(spark, root, "chat_messages")


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_context_windows_match_plain_rule(spark, sf001):
    msgs = _messages(spark, sf001)
    rows = _rows(msgs.select("id", "conversation_id", "role", "content"))
    wins = plain.windows(rows, 8)
    got = {r["id"]: [(t["role"], t["content"]) for t in r["context"]] for r in T.context_windows(msgs).collect()}
    expected = {m["id"]: plain.context(wins[m["id"]]) for m in rows if m["role"] == "user"}
    assert got == expected


def test_small_window_and_hot_key_split_agree(spark, sf001):
    msgs = _messages(spark, sf001)
    plain_rows = _rows(msgs.select("id", "conversation_id", "role", "content"))
    wins = plain.windows(plain_rows, 3)
    expected = {m["id"]: plain.context(wins[m["id"]]) for m in plain_rows if m["role"] == "user"}
    for max_rows in (5, 1_000_000):
        got = {
            r["id"]: [(t["role"], t["content"]) for t in r["context"]]
            for r in T.context_windows(msgs, n=3, max_rows=max_rows).collect()
        }
        assert got == expected


def test_user_turn_context_and_recall(spark, sf001):
    msgs = _messages(spark, sf001)
    rows = _rows(msgs.select("id", "conversation_id", "role", "content"))
    wins = plain.windows(rows, 8)
    got = {r["id"]: r for r in T.user_turn_context(msgs, max_rows=7).collect()}
    flags = {r["id"]: r for r in T.flag_recall_turns(msgs).collect()}
    for m in rows:
        if m["role"] != "user":
            continue
        users = [r["content"] for r in wins[m["id"]] if r["role"] == "user"]
        g = got[m["id"]]
        assert g["latest_user"] == m["content"]
        assert g["previous_user"] == (users[-2] if len(users) > 1 else None)
        assert g["user_hint"] == " ".join(users)[:200]
        prev = users[-2] if len(users) > 1 else None
        assert flags[m["id"]]["previous_user"] == (prev or None)


def test_estimate_tokens_matches_json_length(spark, sf001):
    msgs = _messages(spark, sf001)
    rows = _rows(msgs.select("id", "conversation_id", "role", "content"))
    wins = plain.windows(rows, 8)
    expected = {}
    for conv in plain.by_conversation(rows).values():
        for prev, cur in zip(conv, conv[1:]):
            if cur["role"] == "assistant" and prev["role"] == "user":
                expected[cur["id"]] = plain.estimate(plain.context(wins[prev["id"]]), cur["content"])
    got = {r["id"]: (r["prompt_tokens"], r["completion_tokens"], r["total_tokens"]) for r in T.estimate_tokens(msgs, max_rows=6).collect()}
    assert got == expected


def test_estimate_tokens_example(spark):
    df = spark.createDataFrame([(1, "c", "user", "hi"), (2, "c", "assistant", "ok")], "id long, conversation_id string, role string, content string")
    (row,) = T.estimate_tokens(df).collect()
    ctx = plain.context([{"role": "user", "content": "hi"}])
    assert (row["prompt_tokens"], row["completion_tokens"], row["total_tokens"]) == plain.estimate(ctx, "ok")
    # Without the system prompt the context [user 'hi'] is 35 characters long.
    assert plain.estimate([("user", "hi")], "ok") == (8, 0, 9)


MESSAGE = "id long, conversation_id string, role string, content string"


def test_rolling_summary_keeps_the_last_two_texts_of_each_role(spark):
    rows = [(1, "c", "user", "a"), (2, "c", "assistant", "A"), (3, "c", "user", "b"), (4, "c", "user", "c"), (5, "c", "assistant", "C"),
            (6, "d", "assistant", "alone"), (7, "c", "assistant", "x" * 600)]
    got = {r["id"]: r["summary"] for r in T.rolling_summary(spark.createDataFrame(rows, MESSAGE)).collect()}
    assert got[2] == "User topics: ['a'] | Assistant replies: ['A']"
    assert got[5] == "User topics: ['b', 'c'] | Assistant replies: ['A', 'C']"
    assert got[6] == "Assistant replies: ['alone']"
    assert got[7] == "User topics: ['b', 'c'] | Assistant replies: ['C', '" + "x" * 448
    assert len(got) == 4 and len(got[7]) == 500


def test_rolling_summary_is_the_same_when_conversations_are_split(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        msgs = _messages(spark, root)
        whole, split = (sorted(map(tuple, T.rolling_summary(msgs, max_rows=n).select("id", "summary").collect())) for n in (1_000_000, 4))
        assert whole == split and whole


def test_summary_quoting_of_odd_text(spark):
    quoted = {
        "it's": "\"it's\"", 'say "hi"': "'say \"hi\"'", "both ' and \"": "'both \\' and \"'", "tab\tnew\nline\\": "'tab\\tnew\\nline\\\\'",
        "bell\x07 nbsp\xa0": "'bell\\x07 nbsp\\xa0'", "emoji 😀 é": "'emoji 😀 é'",
    }
    rows = [(i, f"c{i}", "assistant", text) for i, text in enumerate(quoted)]
    got = {r["id"]: r["summary"] for r in T.rolling_summary(spark.createDataFrame(rows, MESSAGE)).collect()}
    assert got == {i: f"Assistant replies: [{text}]" for i, text in enumerate(quoted.values())}


def test_recall_examples(spark):
    df = spark.createDataFrame([("What did I just say?!",), ("WHAT DID I JUST SAY???",), ("what did  i just say",)], "t string")
    assert [r[0] for r in df.select(T.recall_requested(F.col("t"))).collect()] == [True, True, False]


def test_chunks_rejoin_to_content(spark, sf001):
    msgs = _messages(spark, sf001)
    chunks = T.chunk_messages(msgs).collect()
    by_id = {}
    for r in chunks:
        by_id.setdefault(r["id"], []).append((r["chunk_index"], r["chunk"]))
    contents = {r["id"]: r["content"] for r in msgs.select("id", "content").collect()}
    for mid, parts in by_id.items():
        parts.sort()
        assert "".join(p for _, p in parts) == contents[mid]
        assert all(len(p) == 32 for _, p in parts[:-1]) and len(parts[-1][1]) <= 32
    empty = spark.createDataFrame([(1, ""), (2, None), (3, "x" * 33)], "id long, content string")
    got = sorted((r["id"], r["chunk_index"], len(r["chunk"])) for r in T.chunk_messages(empty).collect())
    assert got == [(1, 0, 0), (3, 0, 32), (3, 1, 1)]


def test_activity_stats_and_positions(spark, sf001):
    msgs = _messages(spark, sf001)
    rows = _rows(msgs)
    stats = {r["conversation_id"]: r for r in T.conversation_activity_stats(msgs, max_rows=5).collect()}
    for cid, conv in plain.by_conversation(rows).items():
        s = stats[cid]
        assert s["messages"] == len(conv)
        unanswered = sum(
            1 for i, m in enumerate(conv)
            if m["role"] == "user" and (i + 1 == len(conv) or conv[i + 1]["role"] != "assistant")
        )
        assert s["unanswered_user_turns"] == unanswered
    cid = max(plain.by_conversation(rows).items(), key=lambda kv: len(kv[1]))[0]
    got = T.conversation_messages(msgs, cid, max_rows=4).orderBy("position").collect()
    assert [r["id"] for r in got] == sorted(m["id"] for m in rows if m["conversation_id"] == cid)
    assert [r["position"] for r in got] == list(range(1, len(got) + 1))


def test_refresh_summaries_use_latest_reply(spark, sf001):
    msgs = _messages(spark, sf001)
    threads = read_table(spark, sf001, "chat_threads")
    per_reply = {r["id"]: r["summary"] for r in T.rolling_summary(msgs).collect()}
    latest = {}
    for r in msgs.filter(F.col("role") == "assistant").select("id", "conversation_id").collect():
        latest[r["conversation_id"]] = max(latest.get(r["conversation_id"], r["id"]), r["id"])
    thread_ids = {r["id"] for r in threads.select("id").collect()}
    got = {r["id"]: r["summary"] for r in T.refresh_thread_summaries(threads, msgs).collect()}
    assert got == {cid: per_reply[mid] for cid, mid in latest.items() if cid in thread_ids}
