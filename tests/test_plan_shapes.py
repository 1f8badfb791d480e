import inspect
import re

import pytest

from parlance.jobs import conversations, dashboard, inference, ingest, providers, quality, repair, service, telemetry, transcripts

def _takes_spark_and_root(fn) -> bool:
    params = list(inspect.signature(fn).parameters.values())
    return [p.name for p in params[:2]] == ["spark", "root"] and all(
        p.default is not inspect.Parameter.empty for p in params[2:]
    )


MODULES = [conversations, dashboard, inference, ingest, providers, quality, repair, service, telemetry, transcripts]
JOBS = sorted(
    (f"{m.__name__.rsplit('.', 1)[1]}.{name}", fn)
    for m in MODULES
    for name, fn in inspect.getmembers(m, inspect.isfunction)
    if fn.__module__ == m.__name__ and not name.startswith("_")
    and _takes_spark_and_root(fn)
)
PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")
# Windows over the whole input are allowed only on data already reduced to
# one row per group or to a top-k, or on a table ranked by ``global_rank``,
# which uses one window only while the table has at most ``max_rows`` rows
# and numbers larger tables in blocks.
WHOLE_INPUT_WINDOWS = {
    "dashboard.provider_mix", "dashboard.recent_logs", "dashboard.top_conversations_by_tokens",
    "conversations.list_conversations", "inference.append_assistant_messages",
    "repair.recover_lost_telemetry", "repair.store_call_turns",
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _spec_arguments(line: str) -> list[str]:
    """Top-level arguments of the first ``windowspecdefinition(...)``."""
    start = line.index("windowspecdefinition(") + len("windowspecdefinition(")
    depth, args, current = 0, [], ""
    for ch in line[start:]:
        if ch == "(":
            depth += 1
        elif ch == ")":
            if depth == 0:
                break
            depth -= 1
        if ch == "," and depth == 0:
            args.append(current.strip())
            current = ""
        else:
            current += ch
    args.append(current.strip())
    return args


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window nodes whose specification has no partition key: every argument
    is a sort order or the frame."""
    out = []
    for line in plan.splitlines():
        if "Window [" in line and "WindowGroupLimit" not in line and "windowspecdefinition(" in line:
            keys = [a for a in _spec_arguments(line)
                    if not a.startswith("specifiedwindowframe") and " ASC NULLS" not in a and " DESC NULLS" not in a]
            if not keys:
                out.append(line.strip())
    return out


def test_window_check_sees_whole_input_windows(spark, sf001):
    assert _unpartitioned_windows(_plan(dashboard.provider_mix(spark, sf001)))
    assert not _unpartitioned_windows(_plan(transcripts.context_windows(spark, sf001)))


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_no_python_and_partitioned_windows(spark, sf001, name, job):
    plan = _plan(job(spark, sf001))
    assert not PYTHON_NODES.search(plan), name
    for line in _unpartitioned_windows(plan):
        assert name in WHOLE_INPUT_WINDOWS, (name, line[:200])
