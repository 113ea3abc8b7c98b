"""Spark's lenient JSON parser must accept exactly the same responses as a strict parser."""

import json
import re
from datetime import datetime

from gleanhouse.plans import weather
from tests.support.tables import assert_same_rows, create_df

# Synthetic response that the test corrupts at every character position.
VALID_RESPONSE = (
    '{"status":"OK","rows":[{"tm":"202502282359","temp":"-","wind":-99.9,"rain":{"a":[1]}},'
    '{"x":[true],"tm":"202503010000","temp":20.5,"humidity":7,"rain":null}],"more":{"rows":1}}'
)
MALFORMED_RESPONSES = [
    VALID_RESPONSE + ", null] junk",
    VALID_RESPONSE + ', {"status": "OK"}] junk',
    VALID_RESPONSE.replace('"202502282359"', '"+0202502282359"'),
    VALID_RESPONSE.replace('"202502282359"', "202502282359"),
]


def generate_corruptions(text):
    for pos in range(len(text) + 1):
        prefix, suffix = text[:pos], text[pos:]
        yield from (prefix, suffix, prefix + suffix[1:])
        yield from (
            prefix + token + suffix for token in [*'{}[],:"\\ \n0-.e', "NaN", "1,"]
        )


def parse_entries_strictly(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        response = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return None
    is_ok = isinstance(response, dict) and response.get("status") == "OK"
    return (
        response["rows"] if is_ok and isinstance(response.get("rows"), list) else None
    )


def strict_reading(entry):
    timestamp = entry.get("tm") if isinstance(entry, dict) else None
    if not isinstance(timestamp, str) or not re.fullmatch("[0-9]{12}", timestamp):
        return None
    values = {name: entry.get(key) for name, key in weather.MEASURES.items()}
    measures = {
        k: v if type(v) in (int, float) and v != -99.9 else None
        for k, v in values.items()
    }
    return {"observed_at": datetime.strptime(timestamp, "%Y%m%d%H%M"), **measures}


def test_corrupted_response_parsing_matches_strict_parser(spark):
    bodies = sorted({*generate_corruptions(VALID_RESPONSE), *MALFORMED_RESPONSES})
    payloads = create_df(spark, "sent body", *((body, body) for body in bodies))
    entries = weather.explode_payload_entries(payloads)

    expected_flags = [
        {"sent": body, "usable": parse_entries_strictly(body) is not None}
        for body in bodies
    ]
    assert_same_rows(entries.select("sent", "usable").distinct(), expected_flags)
    expected_readings = [
        {"sent": body, **reading}
        for body in bodies
        for reading in map(strict_reading, parse_entries_strictly(body) or [])
        if reading
    ]
    valid_df = entries.where("observed_at IS NOT NULL")
    assert_same_rows(
        valid_df.select("sent", "observed_at", *weather.MEASURES), expected_readings
    )
