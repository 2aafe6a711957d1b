"""Keyed message, people and key/value jobs compared with SQL at sf0.01."""

from __future__ import annotations

import pytest

from quire.plans import key_value, messages, people, starter
from tests.compare import assert_same

CASES = [
    (messages.fanout_message_load, messages.FANOUT_TABLES_SQL),
    (messages.fanout_survivor_counts, messages.SURVIVOR_COUNTS_SQL),
    (messages.latest_messages, messages.LATEST_MESSAGES_SQL),
    (messages.channel_timeline, messages.CHANNEL_TIMELINE_SQL),
    (messages.channel_customer_timeline, messages.CHANNEL_CUSTOMER_TIMELINE_SQL),
    (messages.compact_message_table, messages.LATEST_MESSAGES_SQL),
    (messages.distinct_writes, messages.DISTINCT_WRITES_SQL),
    (messages.partition_sizes, messages.PARTITION_SIZES_SQL),
    (messages.key_errors, messages.KEY_ERRORS_SQL),
    (messages.messages_in_range, messages.MESSAGES_IN_RANGE_SQL),
    (messages.sentiment_by_channel_day, messages.SENTIMENT_BY_CHANNEL_DAY_SQL),
    (messages.word_counts_by_sentiment, messages.WORD_COUNTS_BY_SENTIMENT_SQL),
    (people.people_upsert, people.CURRENT_PEOPLE_SQL),
    (people.insert_people_values, people.PEOPLE_AFTER_INSERTS_SQL),
    (people.born_before, people.BORN_BEFORE_SQL),
    (people.id_lookup, people.ID_LOOKUP_SQL),
    (people.name_lookup, people.NAME_LOOKUP_SQL),
    (people.projection, people.PROJECTION_SQL),
    (people.typed_scan, people.TYPED_PEOPLE_SQL),
    (people.format_people, people.FORMATTED_PEOPLE_SQL),
    (people.stamp_time, people.STAMPED_PEOPLE_SQL),
    (people.history, people.HISTORY_SQL),
    (key_value.key_value_reload, key_value.CODE_PAIRS_SQL),
    (key_value.key_value_drop_reload, key_value.CODE_PAIRS_SQL),
    (starter.starter_transforms, starter.STARTER_STEPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


def test_typed_scan_round_trip(spark, sf001):
    current = people.current_people(people.read_person_writes(spark, sf001))
    records = people.typed_records(current)
    assert records.columns == ["id", "name", "birthDate"]
    back = people.from_typed_records(records)
    assert back.columns == current.columns
    assert back.exceptAll(current).count() == 0 and current.exceptAll(back).count() == 0
