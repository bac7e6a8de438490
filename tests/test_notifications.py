"""Test object key decoding and message parsing on synthetic, often deliberately malformed data."""

import json
import random
from urllib.parse import unquote_plus

from pyspark.sql import functions as F

from flagfall.functions.object_keys import decode_key
from flagfall.operators.notifications import parse_file_notifications
from flagfall.schemas import NOTIFICATIONS_SCHEMA
from flagfall.session import create_local_df
from tests.builders import values


def messages(spark, bodies):
    rows = [
        {"message_id": message_id, "body": body}
        for message_id, body in enumerate(bodies)
    ]
    return create_local_df(spark, rows, NOTIFICATIONS_SCHEMA)


def test_decode_key_matches_unquote_plus(spark):
    rng = random.Random(1)
    escapes = "%25 %2B %2f %00 %80 %9F %A0 %BF %C0 %C3 %E0 %E8 %ED %ed %F0 %F4 %F5 %FF %90".split()
    tokens = [*escapes, *"%%+a4Fü車-😀"]
    keys = ["".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(20000)]
    keys_df = create_local_df(spark, [{"key": key} for key in keys], {"key": "string"})
    decoded = dict(keys_df.select("key", decode_key(F.col("key"))).collect())
    assert decoded == {key: unquote_plus(key) for key in keys}


def test_body_truncated_at_any_offset_is_malformed(spark):
    record = {
        "s3": {"bucket": {"name": "b"}, "object": {"key": "k\\", "size": 1}},
        "tags": [{}],
    }
    body = json.dumps({"Records": [record, record], "after": [1]})
    parsed_df = parse_file_notifications(
        messages(spark, [body[:end] for end in range(len(body))])
    )
    assert values(parsed_df, "record_no", "bucket_name") == [(0, None)] * len(body)


def test_malformed_record_does_not_affect_other_records(spark):
    body = '{"Records": [{"a": 1, "a": "\\n"}, {"s3": []}, {"s3": {"object": {"key": "a+b"}}}]}'
    parsed_df = parse_file_notifications(messages(spark, [body, '{"Records": []}']))
    assert values(parsed_df, "record_no", "object_key") == [
        (1, None),
        (2, None),
        (3, "a b"),
    ]


def test_trailing_content_cannot_escape_json_wrapper(spark):
    body = json.dumps(
        {"Records": [{"s3": {"bucket": {"name": "b"}, "object": {"key": "k"}}}]}
    )
    suffixes = [",null] junk", ",{}]", "]", ',{"end":""}]', f",{body}", " junk"]
    parsed_df = parse_file_notifications(
        messages(spark, [body + suffix for suffix in suffixes])
    )
    assert values(parsed_df, "record_no") == [0] * len(suffixes)
