"""A plain-Python replay of roster write commands, the brute-force model of the versioned table."""

from __future__ import annotations

from collections import defaultdict


def _max_null_lowest(values):
    present = [v for v in values if v is not None]
    return max(present) if present else None


def replay_model(rows: list[dict]):
    """Returns (versions, outcomes).

    versions: list of dicts with version, write_seq, written_at, operation, batch_rows,
    schema (list of names), rows (list of tuples in schema order), matched, unmatched.
    outcomes: dict write_seq -> (unknown_columns, accepted, version).
    """
    by_seq = defaultdict(list)
    for r in rows:
        by_seq[r["write_seq"]].append(r)
    schema = ["id", "name"]
    table: list[dict] = []
    versions, outcomes = [], {}
    for seq in sorted(by_seq):
        batch = by_seq[seq]
        meta = batch[0]
        cols = list(meta["batch_columns"])
        lower = {c.lower() for c in schema}
        unknown = [c for c in cols if c.lower() not in lower]
        if unknown and not meta["merge_schema"]:
            outcomes[seq] = (",".join(unknown), False, None)
            continue
        schema = schema + unknown
        values = [{c: r[c] for c in cols} for r in batch]
        matched = unmatched = None
        op = meta["operation"]
        if op == "OVERWRITE":
            table = [{c: v.get(c) for c in schema} for v in values]
        elif op in ("INSERT", "APPEND"):
            table = [{c: t.get(c) for c in schema} for t in table] + [{c: v.get(c) for c in schema} for v in values]
        else:
            per_id = defaultdict(list)
            for v in values:
                if v["id"] is not None:
                    per_id[v["id"]].append(v)
            assign = {
                k: {c: _max_null_lowest([v[c] for v in vs]) for c in cols if c != "id"} for k, vs in per_id.items()
            }
            table = [{c: t.get(c) for c in schema} for t in table]
            ids = {t["id"] for t in table}
            matched = 0
            for t in table:
                if t["id"] in assign:
                    t.update(assign[t["id"]])
                    matched += 1
            unmatched = len([k for k in assign if k not in ids])
        version = len(versions)
        outcomes[seq] = (",".join(unknown) if unknown else None, True, version)
        versions.append(
            {
                "version": version,
                "write_seq": seq,
                "written_at": meta["written_at"],
                "operation": op,
                "batch_rows": len(batch),
                "schema": list(schema),
                "rows": [tuple(t[c] for c in schema) for t in table],
                "matched": matched,
                "unmatched": unmatched,
            }
        )
    return versions, outcomes
