from parlance.operators.inference import append_assistant_messages
from parlance.operators.threads import list_conversations
from parlance.operators.windows import split_hot_keys
from parlance.sources import read_table


def test_list_conversations_rank_is_exact(spark, sf001):
    threads = read_table(spark, sf001, "chat_threads")
    rows = threads.collect()
    expected = [r["id"] for r in sorted(rows, key=lambda r: (-r["updated_at"].timestamp(), r["id"]))]
    got = sorted(list_conversations(threads).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, len(rows) + 1))
    assert [r["id"] for r in got] == expected


def test_assistant_ids_follow_finish_time(spark, sf001):
    calls = read_table(spark, sf001, "model_calls")
    messages = read_table(spark, sf001, "chat_messages")
    max_id = max(r["id"] for r in messages.select("id").collect())
    ok = [r for r in calls.collect() if r["status"] == "success"]
    order = [r["request_id"] for r in sorted(ok, key=lambda r: (r["finished_at"], r["request_id"]))]
    got = append_assistant_messages(calls, messages).collect()
    assert sorted(r["id"] for r in got) == list(range(max_id + 1, max_id + 1 + len(ok)))
    assert [r["request_id"] for r in sorted(got, key=lambda r: r["id"])] == order


def test_blocks_of_a_hot_key_hold_about_equal_rows(spark):
    rows = [("k", i) for i in range(100)] + [("k", 10**9), ("cold", 1)]
    blocked = split_hot_keys(spark.createDataFrame(rows, "key string, at long"), "key", "at", 0, max_rows=10)
    sizes = [r["count"] for r in blocked.groupBy("key", "_block").count().collect()]
    assert max(sizes) <= 20 and sum(sizes) == 102
