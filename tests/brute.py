"""Straightforward sequential versions of the stateful rules, for checking the
distributed jobs on small inputs."""

from __future__ import annotations

from collections import defaultdict


def _key(v):
    return (v is not None, v if v is not None else "")


def login_sequences(rows):
    """rows: (user_id, ip, login_state, ts) -> {user: [(ts, state, ip), ...]} in sequence order."""
    seqs = defaultdict(list)
    for user, ip, state, ts in rows:
        if user is None or ts is None:
            continue
        seqs[user].append((ts, state, ip))
    for user in seqs:
        seqs[user].sort(key=lambda e: (e[0], _key(e[1]), _key(e[2])))
    return seqs


def fail_bursts(rows, min_fails=2, horizon=2):
    out = []
    for user, events in login_sequences(rows).items():
        period = None  # [start, first, last, count]
        for ts, state, _ip in events:
            if period is not None and ts > period[0] + horizon:
                if period[3] >= min_fails:
                    out.append((user, period[1], period[2], period[3]))
                period = None
            if state == "fail":
                if period is None:
                    period = [ts, ts, ts, 1]
                else:
                    period[2], period[3] = ts, period[3] + 1
            elif period is not None:
                period = None
        if period is not None and period[3] >= min_fails:
            out.append((user, period[1], period[2], period[3]))
    return out


def greedy_match(pays, receipts, lower=-3, upper=5):
    """pays: (tx, order_id, ts); receipts: (tx, channel, ts). One-to-one greedy
    matching per tx: pays by (ts, order_id), each takes the earliest unmatched
    receipt (by ts, channel nulls first) within [ts + lower, ts + upper];
    ``lower``/``upper`` None means unbounded."""
    by_tx_p, by_tx_r = defaultdict(list), defaultdict(list)
    for p in pays:
        by_tx_p[p[0]].append(p)
    for r in receipts:
        by_tx_r[r[0]].append(r)
    out = []
    for tx in set(by_tx_p) | set(by_tx_r):
        ps = sorted(by_tx_p[tx], key=lambda p: (p[2], p[1]))
        rs = sorted(by_tx_r[tx], key=lambda r: (r[2], _key(r[1])))
        used = [False] * len(rs)
        for p in ps:
            hit = None
            for i, r in enumerate(rs):
                if used[i]:
                    continue
                if (lower is None or r[2] >= p[2] + lower) and (upper is None or r[2] <= p[2] + upper):
                    hit = i
                    break
            if hit is None:
                out.append((tx, p[1], p[2], None, None, "unmatched_pay"))
            else:
                used[hit] = True
                out.append((tx, p[1], p[2], rs[hit][2], rs[hit][1], "matched"))
        for i, r in enumerate(rs):
            if not used[i]:
                out.append((tx, None, None, r[2], r[1], "unmatched_receipt"))
    return out
