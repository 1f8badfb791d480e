"""Two-way labelling of a small graph by maximum flow.

Every node pays one of two costs for its label and every edge pays its weight
when its ends get different labels. The cheapest labelling is a minimum cut.
"""

from __future__ import annotations

from collections import deque


def cheapest_labels(gain: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Label per node; ``gain`` is what a node saves by the label True (below 0: by False).

    ``edges`` holds (node, node, weight). Nodes with a gain are fed from the
    source, the others drain to the sink; flow along shortest residual paths
    (level by level) until the sink is cut off, then everything still
    reachable from the source is True.
    """
    n = len(gain)
    source, sink = n, n + 1
    to: list[int] = []
    room: list[int] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def connect(a: int, b: int, forth: int, back: int) -> None:
        out[a].append(len(to)), to.append(b), room.append(forth)
        out[b].append(len(to)), to.append(a), room.append(back)

    for node, value in enumerate(gain):
        connect(source, node, value, 0) if value > 0 else connect(node, sink, -value, 0)
    for a, b, weight in edges:
        connect(a, b, weight, weight)
    while True:
        level = [-1] * (n + 2)
        level[source], queue = 0, deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [level[node] >= 0 for node in range(n)]
        untried, path, at = [0] * (n + 2), [], source
        while True:
            if at == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(i for i, e in enumerate(path) if not room[e])
                at = to[path[full] ^ 1]
                del path[full:]
            elif untried[at] < len(out[at]):
                e = out[at][untried[at]]
                if room[e] and level[to[e]] == level[at] + 1:
                    path.append(e)
                    at = to[e]
                else:
                    untried[at] += 1
            elif path:
                at = to[path.pop() ^ 1]
                untried[at] += 1
            else:
                break
