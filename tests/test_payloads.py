"""Fields of vendor payloads whose JSON type matters.  The payloads are made up for the test."""

from __future__ import annotations

from tickwise.sources.payloads import last_close_fields


def test_only_text_is_a_market_state(spark):
    payloads = ['{"previousClose": 2.5, "marketState": "CLOSED"}', '{"previousClose": 2.5, "marketState": 7}',
                '{"previousClose": 2.5, "marketState": null}', '{"previousClose": "N/A", "marketState": "POST"}',
                '{"previousClose": 2.5, "marketState": {"a": 1}}', '{"marketState": "PRE"}', "{}", '{"marketState": "CL', None]
    polls = spark.createDataFrame(enumerate(payloads), "n int, payload string")
    assert [tuple(r) for r in polls.orderBy("n").select(*last_close_fields()).collect()] == [
        (2.5, "CLOSED"), (2.5, None), (2.5, None), (None, "POST"), (2.5, None), (None, "PRE"), *[(None, None)] * 3]
