"""A model that runs offline and always gives the same answer.

It stands in for a provider in trials and answers conversations that are
routed to no real one. It repeats what the user said, and keeps to the last
turns it is given.
"""

from __future__ import annotations

import json
import re

from parlance.operators.transcripts import HINT_CHARS, RECALL_PHRASE


def _asks_to_repeat(text: str) -> bool:
    return RECALL_PHRASE in re.sub(r"[^a-z0-9\s]", "", text.lower())


def reply_to(messages: list[dict]) -> str:
    """The answer to the last user message of a context."""
    users = [m["content"] for m in messages if m["role"] == "user"]
    latest, previous = users[-1], users[-2] if len(users) > 1 else None
    if _asks_to_repeat(latest):
        return f"You said: {previous}" if previous else "I don't see an earlier user message to repeat."
    hint = " ".join(users)[:HINT_CHARS] or "none yet"
    return (f"I am a lightweight local mock model. You said: {latest}. I am keeping the last turns in context: {hint}. "
            "Ask a follow-up and I will continue the thread.")


def mock_client():
    """A model function; tokens are estimated at four characters each."""
    def generate(messages: list[dict], model: str) -> tuple[str, dict]:
        text = reply_to(messages)
        prompt, reply = len(json.dumps(messages)), len(text)
        return text, {"prompt_tokens": prompt // 4, "completion_tokens": reply // 4, "total_tokens": (prompt + reply) // 4}

    return generate
