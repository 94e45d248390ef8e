"""Reference models for the schema registry jobs."""

from collections import Counter

from tests.model.estate import identical, traced
from tests.model.formats import schema_id


def count_schema_ids(records):
    return Counter(
        identifier for identifier in map(schema_id, records) if identifier is not None
    )


def count_schema_ids_by_topic(estate):
    return {
        topic: count_schema_ids(estate.records_of(topic)) for topic, _ in estate.log
    }


def get_subject_versions(items):
    return {(item["subject"], item["version"]) for item in items or []}


def schema_export(estate):
    for topic, counts in count_schema_ids_by_topic(estate).items():
        for identifier, count in counts.items():
            schema_details = None, None, None
            if row := estate.source.get(identifier):
                subjects = ",".join(
                    f"{subject}:{version}"
                    for subject, version in sorted(
                        get_subject_versions(row["subjects"])
                    )
                )
                schema_details = (
                    row["schema_type"] or "AVRO",
                    row["schema_text"],
                    subjects,
                )
            yield topic, identifier, count, bool(row), *schema_details, set(
                counts
            ) <= set(estate.source)


def schema_import(estate):
    actions = {}
    for topic, counts in count_schema_ids_by_topic(estate).items():
        if set(counts) <= set(estate.source):
            matches_target = {
                i: identical(estate.source[i], estate.target[i])
                for i in counts
                if i in estate.target
            }
            for i in counts:
                action_if_missing = (
                    "import" if all(matches_target.values()) else "blocked"
                )
                actions[topic, i] = {
                    True: "skip",
                    False: "conflict",
                    None: action_if_missing,
                }[matches_target.get(i)]
    imported_ids = {i for (_, i), action in actions.items() if action == "import"}
    for (topic, i), action in actions.items():
        version_count = (
            len(get_subject_versions(estate.source[i]["subjects"]))
            if action == "import"
            else 0
        )
        yield topic, i, action, version_count, action == "skip" or i in imported_ids


def schema_resolution_check(estate):
    counts_by_restore = {}
    for (restore, _), records in estate.restored.items():
        counts_by_restore.setdefault(restore, Counter()).update(
            count_schema_ids(record for _, record in traced(records))
        )
    for restore, counts in counts_by_restore.items():
        for i, count in counts.items():
            is_identical = identical(estate.source.get(i), estate.target.get(i))
            yield restore, i, count, i in estate.source, i in estate.target, is_identical


def schema_reference_closure(estate):
    id_by_version = {
        pair: i
        for i, row in estate.source.items()
        for pair in get_subject_versions(row["subjects"])
    }
    dependencies = {
        i: {
            id_by_version[pair]
            for pair in get_subject_versions(row["refs"])
            if pair in id_by_version
        }
        for i, row in estate.source.items()
    }
    for topic, counts in count_schema_ids_by_topic(estate).items():
        depths, frontier, depth = {}, set(counts) & set(estate.source), 0
        while frontier:
            depths |= dict.fromkeys(frontier, depth)
            frontier, depth = {
                dependency for i in frontier for dependency in dependencies[i]
            } - set(depths), depth + 1
        for i, depth in depths.items():
            dangling_refs = get_subject_versions(estate.source[i]["refs"]) - set(
                id_by_version
            )
            dependent_count = sum(i in dependencies[j] for j in depths)
            yield topic, i, depth, len(dangling_refs), dependent_count, identical(
                estate.source[i], estate.target.get(i)
            )
