"""Test that envelopes preserve poll data and a collector's last iteration sets its exit code."""

import json
from pathlib import Path

import pytest

from tapelake.jobs import bronze, polling
from tapelake.plans.polling import poll_envelope_job
from tapelake.sources.landing import Landing
from tests.support import (
    NOON,
    assert_matches_sql,
    make_dataframe,
    poll,
    read_table_rows,
    values,
)


def parse_ordered_json(text):
    """Parse JSON with objects as ordered key-value pairs. Return ``None`` if not strict JSON."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text or "", object_pairs_hook=tuple, parse_constant=reject_constant
        )
    except ValueError:
        return None


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_envelope_serializes_poll_as_single_line_json(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    envelopes_df = poll_envelope_job(spark, data_dir)
    assert_matches_sql(envelopes_df.drop("envelope"), data_dir, "envelope_fields")
    payloads = {
        row["poll_id"]: row["payload"]
        for row in read_table_rows(data_dir, "exchange_polls")
    }
    for row in envelopes_df.collect():
        fields = dict(parse_ordered_json(row.envelope))
        parsed = dict(fields.pop("parsed"))
        assert "\n" not in row.envelope and "\r" not in row.envelope
        assert list(parsed) == ["last_price", "quote_symbol", "parse_error"]
        assert fields == {
            "asset_symbol": "TOK",
            "exchange": row.exchange,
            "url": row.url,
            "event_ts": row.event_ts,
            "response": parse_ordered_json(payloads[row.poll_id]),
            "schema_version": "api_v1",
        }


def test_delivery_counts_fetches_for_selected_exchanges(spark, tmp_path):
    rows = [poll(1), poll(2, fetch_ok=False), poll(3, "okx"), poll(4, "kraken")]
    polls_df = make_dataframe(spark, "exchange_polls", rows)
    delivery = polling.deliver_envelopes(
        polls_df, str(tmp_path), [" Binance", "okx"], "ABC"
    )
    assert (delivery.scanned, delivery.succeeded, delivery.failed) == (3, 2, 1)
    names = values(polling.read_envelopes(spark, delivery.path), "file_name")
    assert len(names) == 3 and names[0] == "abc_api_binance_20260102T120001000000Z.json"


@pytest.mark.parametrize("exchanges", [[], [" "], ["okx", "nowhere"]])
def test_rejects_empty_or_unknown_exchange_selection(spark, lake, exchanges):
    with pytest.raises(ValueError, match="Choose one or more"):
        polling.deliver_envelopes(
            make_dataframe(spark, "exchange_polls", []), lake.root, exchanges
        )
    assert not Path(lake.root).exists()


def test_ingest_keeps_polls_with_same_timestamp_and_deduplicates_redelivery(
    spark, lake
):
    polls_df = make_dataframe(
        spark, "exchange_polls", [poll(poll_id, polled_at=NOON) for poll_id in (1, 2)]
    )
    landing = Landing(lake.path("landing"), "bundles")
    for _ in range(2):
        polling.deliver_envelopes(polls_df, landing.path)
    assert bronze.ingest(lake, landing.read(spark)).moved == 2


@pytest.mark.parametrize(("failed_iteration", "exit_code"), [(1, 0), (2, 2)])
def test_only_the_last_iteration_sets_the_exit_code(
    spark, lake, failed_iteration, exit_code
):
    rows = [
        poll(1),
        poll(2, iteration=2),
        poll(3, payload="{}", iteration=failed_iteration),
    ]
    validation = polling.validate_polls(
        lake, make_dataframe(spark, "exchange_polls", rows)
    )
    assert (validation.records.rows, validation.summary.rows) == (3, 2)
    assert validation.exit_code == exit_code
    assert values(lake.audit("poll_iterations").read(), "exit_code") == [
        None,
        exit_code,
    ]
    assert values(lake.audit("poll_validation").read(), "last_price") == [
        None,
        0.25,
        0.25,
    ]
