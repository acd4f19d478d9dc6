"""Reference implementations of the jobs on entity instance history and relationships."""

import math
import re
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

from tests.bruteforce.data import group_by

LINK_TARGETS = {
    "parentaccountid": "account",
    "parentcustomerid": "account",
    "serviceaccount": "account",
    "masterid": "contact",
    "reportedbycontact": "contact",
    "workorder": "workorder",
}


def candidates(data):
    """Return ``(version, is_stored, is_delete, sha_key)`` for each versioned row, by instance."""
    rows = [
        (
            entity,
            r["primaryentityid"],
            r["versionnumber"],
            True,
            r["eventtype"],
            r["sha_key"],
        )
        for entity, r in data.all_stored
    ] + [
        (
            m.entity,
            m.primaryentityid,
            m.texts.get("versionnumber"),
            False,
            m.eventtype,
            m.key,
        )
        for m in data.good
    ]
    by_instance = defaultdict(list)
    for entity, instance_id, version, is_stored, event, key in rows:
        if instance_id is not None and re.fullmatch("[0-9]{1,18}", version or ""):
            is_delete = (event or "").lower() == "delete"
            by_instance[entity, instance_id].append(
                (int(version), is_stored, is_delete, key)
            )
    return by_instance


def upsert_current_state(data):
    for instance, rows in candidates(data).items():
        top_priority = max(row[:3] for row in rows)
        version, is_stored, is_delete, key = min(
            row for row in rows if row[:3] == top_priority
        )
        action = (
            "kept"
            if is_stored
            else "updated" if any(row[1] for row in rows) else "inserted"
        )
        yield *instance, version, key, is_delete, action


def version_gaps(data):
    for instance, rows in candidates(data).items():
        for low, high in pairwise(sorted({row[0] for row in rows})):
            if high - low > 1:
                yield *instance, low + 1, high - 1


def merge_partial_updates(data):
    for instance, messages in data.instances.items():
        state = {}
        for m in messages:
            updates = {key: (text, m.msg_seq) for key, text in m.texts.items()}
            state = {} if m.is_event("delete") else state | updates
        yield from ((*instance, key, *latest) for key, latest in state.items())


def instance_history(data):
    def get_state(m):
        return m and (m.entitydata, m.is_event("delete"))

    for instance, messages in data.instances.items():
        changes = [
            m
            for prev_msg, m in pairwise([None, *messages])
            if get_state(prev_msg) != get_state(m)
        ]
        versions = [
            pair
            for pair in pairwise([*changes, None])
            if not pair[0].is_event("delete")
        ]
        for version_no, (m, next_msg) in enumerate(versions, start=1):
            ended_by = (
                "open"
                if not next_msg
                else "delete" if next_msg.is_event("delete") else "change"
            )
            yield m.msg_seq, *instance, version_no, m.changed_at, next_msg and next_msg.changed_at, ended_by


def attribute_changes(data):
    for instance, messages in data.instances.items():
        previous = {}
        for m in messages:
            for key, text in m.texts.items():
                is_tracked = key not in ("versionnumber", "modifiedon")
                if is_tracked and key in previous and previous[key][1] != text:
                    yield m.msg_seq, key, *instance, *previous[key], text
                previous[key] = m.msg_seq, text


def renamed_keys(data):
    renames = group_by(
        (
            (entity, old, new, instance_id)
            for (entity, instance_id), messages in data.instances.items()
            for before, after in pairwise(m.texts for m in messages)
            for old in before.keys() - after.keys()
            for new in after.keys() - before.keys()
            if before[old] == after[new]
            and after[new] not in ("", "None", "True", "False")
        ),
        lambda rename: rename[:3],
    )
    for (entity, old, new), occurrences in renames.items():
        reverse_count = len(renames.get((entity, new, old), ()))
        if len(occurrences) > reverse_count:
            yield entity, old, new, len(occurrences), reverse_count, len(
                set(occurrences)
            )


def workorder_account_as_of(data):
    for m in data.good:
        if m.entity == "workorder" and (account_id := m.string("serviceaccount")):
            states = reversed(data.instances.get(("account", account_id), []))
            prior_states = (
                s for s in states if s.changed_at <= m.changed_at and "name" in s.texts
            )
            match = next(prior_states, None)
            yield m.msg_seq, account_id, match and match.msg_seq, match and match.texts[
                "name"
            ]


def orphan_references(data):
    known_keys = set(data.instances) | {
        (e, row["primaryentityid"]) for e, row in data.all_stored
    }
    orphans = (
        (m.entity, key, m.string(key), m.msg_seq)
        for m in data.good
        for key, target in LINK_TARGETS.items()
        if m.string(key) and (target, m.string(key)) not in known_keys
    )
    for group, references in group_by(orphans, lambda reference: reference[:3]).items():
        yield *group, len(references), references[0][3]


def find_root_and_depth(parents, node):
    """Return a node's root and depth, or ``(None, None)`` if its parent chain has a cycle."""
    visited = set()
    while parents[node] is not None:
        if node in visited:
            return None, None
        visited.add(node)
        node = parents[node]
    return node, len(visited)


def account_hierarchy(data):
    accounts = {
        key[1]: messages
        for key, messages in data.instances.items()
        if key[0] == "account"
    }
    parents = {}
    for account_id, messages in accounts.items():
        parent_ids = [
            m.string("parentaccountid")
            for m in messages
            if "parentaccountid" in m.values
        ]
        parents[account_id] = (
            parent_ids[-1] if parent_ids and parent_ids[-1] in accounts else None
        )
    for account_id, parent_id in parents.items():
        root, depth = find_root_and_depth(parents, account_id)
        yield account_id, parent_id, root, depth, root is None


def components(edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def merged_contact_groups(data):
    links = [
        (row["primaryentityid"], row["masterid"]) for row in data.stored("contact")
    ]
    contacts = (m for m in data.good if m.entity == "contact")
    links += [(m.primaryentityid, m.texts.get("masterid")) for m in contacts]
    edges = (
        (a, a if b in (None, "", "None") else b) for a, b in links if a is not None
    )
    return [(node, min(group), len(group)) for node, group in components(edges).items()]


def arrival_lag(data):
    max_event_time, rows = {}, []
    for m in (m for m in data.feed if m.entity and m.operationcreatedon):
        instance = m.entity, m.primaryentityid
        max_event_time[instance] = max(
            max_event_time.get(instance, m.operationcreatedon), m.operationcreatedon
        )
        is_out_of_order = (
            m.primaryentityid is not None
            and max_event_time[instance] > m.operationcreatedon
        )
        lag_ms = (m.enqueued_at - m.operationcreatedon) // timedelta(milliseconds=1)
        rows.append((m.entity, m.enqueued_at.date(), lag_ms, is_out_of_order))
    for entity_day, daily_rows in group_by(rows, lambda row: row[:2]).items():
        lags = sorted(row[2] for row in daily_rows)
        percentiles = (
            lags[math.ceil(len(lags) * percent / 100) - 1] for percent in (50, 95, 100)
        )
        yield *entity_day, len(daily_rows), *percentiles, sum(
            row[3] for row in daily_rows
        )


def batch_volume_alerts(data):
    batches = sorted({m.batch_id for m in data.feed})
    for entity, messages in group_by(
        (m for m in data.feed if m.entity), lambda m: m.entity
    ).items():
        counts = Counter(m.batch_id for m in messages)
        prior_counts = []
        for batch in batches[batches.index(min(counts)) :]:
            baseline, alert = None, "none"
            if len(prior_counts) >= 8:
                baseline = float(statistics.median(prior_counts[-8:]))
                if counts[batch] > 4 * baseline:
                    alert = "spike"
                elif 4 * counts[batch] < baseline:
                    alert = "drop"
            yield batch, entity, counts[batch], baseline, alert
            prior_counts.append(counts[batch])


def stream_hourly_health(data):
    def window_key(m):
        return m.changed_at.replace(minute=0, second=0, microsecond=0), m.entity or ""

    for group, messages in group_by(data.feed, window_key).items():
        late_count = sum(
            m.enqueued_at - m.changed_at > timedelta(hours=1) for m in messages
        )
        yield *group, len(messages), sum(not m.is_object for m in messages), late_count


def stream_current_state(data):
    for instance, (*_, latest) in data.instances.items():
        if not latest.is_event("delete"):
            yield *instance, latest.msg_seq, latest.changed_at, latest.entitydata


def stream_dedupe(data):
    """Yield the first occurrence of each content key not yet stored, assuming in-order arrival."""
    for (entity, key), messages in group_by(
        data.good, lambda m: (m.entity, m.key)
    ).items():
        if (entity, key) not in data.by_key:
            yield key, entity, messages[0].msg_seq


def stream_schema_alerts(data):
    """Return the first occurrence of each new table or column, assuming in-order arrival."""
    schemas = {entity: data.columns(entity) for entity in data.entities}
    alerts = {}
    for m in data.good:
        if m.entity not in schemas:
            alerts.setdefault((m.entity, "new_table", ""), m.msg_seq)
        for column in m.columns.keys() - schemas.get(m.entity, ()):
            alerts.setdefault((m.entity, "new_column", column), m.msg_seq)
    return [(*alert, first_seq) for alert, first_seq in alerts.items()]


def stream_workorder_bookings(data):
    creates = group_by(
        (m for m in data.good if m.is_event("create")), lambda m: m.entity
    )
    bookings = group_by(creates["booking"], lambda m: m.string("workorder"))
    for m in (m for m in creates["workorder"] if m.primaryentityid is not None):
        delays = (
            (b.msg_seq, b.changed_at - m.changed_at)
            for b in bookings[m.primaryentityid]
        )
        matches = [
            (seq, delay // timedelta(seconds=1))
            for seq, delay in delays
            if timedelta(0) <= delay <= timedelta(hours=24)
        ]
        for seq, delay in matches or [(None, None)]:
            yield m.msg_seq, seq, m.primaryentityid, delay


def version_conflicts(data):
    for instance, messages in data.instances.items():
        raw_versions = ((m.texts.get("versionnumber", ""), m) for m in messages)
        versioned = [
            (int(text), m)
            for text, m in raw_versions
            if re.fullmatch("[0-9]{1,18}", text)
        ]
        for version, pairs in group_by(versioned, lambda pair: pair[0]).items():
            if (payload_count := len({m.entitydata for _, m in pairs})) > 1:
                yield *instance, version, len(pairs), payload_count, min(
                    m.msg_seq for _, m in pairs
                )
