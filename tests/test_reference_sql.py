"""Each query with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from payrail.plans import queries as Q
from payrail.plans import record_queries as RQ
from payrail.plans import reference_sql as S
from payrail.plans import stream_queries as SQ
from tests.compare import diff
from tests.conftest import data_dir

TABLES = ["card_feed", "wallet_feed", "total_requests", "count_requests", "record_producers"]

CASES = {
    "source_card": (Q.source_card, S.SOURCE_CARD_SQL),
    "source_wallet": (Q.source_wallet, S.SOURCE_WALLET_SQL),
    "json_payload_check": (Q.json_payload_check, S.JSON_PAYLOAD_CHECK_SQL),
    "json_decode_card": (Q.json_decode_card, S.JSON_DECODE_CARD_SQL),
    "json_decode_wallet": (Q.json_decode_wallet, S.JSON_DECODE_WALLET_SQL),
    "normalize_card": (Q.normalize_card, S.NORMALIZE_CARD_SQL),
    "normalize_wallet": (Q.normalize_wallet, S.NORMALIZE_WALLET_SQL),
    "merge_transactions": (Q.merge_transactions, S.MERGE_TRANSACTIONS_SQL),
    "payload_quarantine": (Q.payload_quarantine, S.PAYLOAD_QUARANTINE_SQL),
    "payload_defect_summary": (Q.payload_defect_summary, S.PAYLOAD_DEFECT_SUMMARY_SQL),
    "split_by_status": (Q.split_by_status, S.SPLIT_BY_STATUS_SQL),
    "split_by_method": (Q.split_by_method, S.SPLIT_BY_METHOD_SQL),
    "rekey_by_method": (Q.rekey_by_method, S.REKEY_BY_METHOD_SQL),
    "dead_letter_output": (Q.dead_letter_output, S.DEAD_LETTER_OUTPUT_SQL),
    "unified_output": (Q.unified_output, S.UNIFIED_OUTPUT_SQL),
    "card_output": (Q.card_output, S.CARD_OUTPUT_SQL),
    "wallet_output": (Q.wallet_output, S.WALLET_OUTPUT_SQL),
    "unified_archive_by_hour": (Q.unified_archive_by_hour, S.UNIFIED_ARCHIVE_BY_HOUR_SQL),
    "assign_record_time": (Q.assign_record_time_query, S.ASSIGN_RECORD_TIME_SQL),
    "late_records": (Q.late_records, S.LATE_RECORDS_SQL),
    "tx_count_per_minute": (Q.tx_count_per_minute, S.TX_COUNT_PER_MINUTE_SQL),
    "late_row_report": (Q.late_row_report, S.LATE_ROW_REPORT_SQL),
    "backfill_counts_range": (Q.backfill_counts_range, S.BACKFILL_COUNTS_RANGE_SQL),
    "total_amount_by_method": (Q.total_amount_by_method, S.TOTAL_AMOUNT_BY_METHOD_SQL),
    "total_amount_by_method_cents": (Q.total_amount_by_method_cents, S.TOTAL_AMOUNT_BY_METHOD_CENTS_SQL),
    "running_total_by_method": (Q.running_total_by_method, S.RUNNING_TOTAL_BY_METHOD_SQL),
    "running_count_per_minute": (Q.running_count_per_minute, S.RUNNING_COUNT_PER_MINUTE_SQL),
    "amount_per_minute": (Q.amount_per_minute, S.AMOUNT_PER_MINUTE_SQL),
    "hourly_totals": (Q.hourly_totals, S.HOURLY_TOTALS_SQL),
    "failure_rate_per_minute": (Q.failure_rate_per_minute, S.FAILURE_RATE_PER_MINUTE_SQL),
    "user_minute_activity": (Q.user_minute_activity, S.USER_MINUTE_ACTIVITY_SQL),
    "rolling_ten_minute_count": (Q.rolling_ten_minute_count, S.ROLLING_TEN_MINUTE_COUNT_SQL),
    "busiest_minutes": (Q.busiest_minutes, S.BUSIEST_MINUTES_SQL),
    "minute_count_gaps": (Q.minute_count_gaps, S.MINUTE_COUNT_GAPS_SQL),
    "lookup_total_amount": (Q.lookup_total_amount, S.LOOKUP_TOTAL_AMOUNT_SQL),
    "total_amount_as_of": (Q.total_amount_as_of, S.TOTAL_AMOUNT_AS_OF_SQL),
    "lookup_tx_count": (Q.lookup_tx_count, S.LOOKUP_TX_COUNT_SQL),
    "tx_count_report": (Q.tx_count_report, S.TX_COUNT_REPORT_SQL),
    "routing_reconciliation": (Q.routing_reconciliation, S.ROUTING_RECONCILIATION_SQL),
    "status_breakdown": (Q.status_breakdown, S.STATUS_BREAKDOWN_SQL),
    "total_amount_by_user": (Q.total_amount_by_user, S.TOTAL_AMOUNT_BY_USER_SQL),
    "top_users_by_amount": (Q.top_users_by_amount, S.TOP_USERS_BY_AMOUNT_SQL),
    "amount_by_card_network": (Q.amount_by_card_network, S.AMOUNT_BY_CARD_NETWORK_SQL),
    "duplicate_transaction_ids": (Q.duplicate_transaction_ids, S.DUPLICATE_TRANSACTION_IDS_SQL),
    "redelivered_records": (Q.redelivered_records, S.REDELIVERED_RECORDS_SQL),
    "failed_payments_by_user": (Q.failed_payments_by_user, S.FAILED_PAYMENTS_BY_USER_SQL),
    "clock_skew_by_method": (Q.clock_skew_by_method, S.CLOCK_SKEW_BY_METHOD_SQL),
    "json_roundtrip_check": (Q.json_roundtrip_check, S.JSON_ROUNDTRIP_CHECK_SQL),
    "late_share_by_partition": (Q.late_share_by_partition, S.LATE_SHARE_BY_PARTITION_SQL),
    "method_mix_per_hour": (Q.method_mix_per_hour, S.METHOD_MIX_PER_HOUR_SQL),
    "payment_routing_job": (SQ.payment_routing_job, S.ROUTES_SQL),
    "payment_stream_job": (SQ.payment_stream_job, S.ROUTES_SQL),
    "stream_totals": (SQ.stream_totals, S.TOTAL_AMOUNT_BY_METHOD_SQL),
    "stream_counts": (SQ.stream_counts, S.TX_COUNT_PER_MINUTE_SQL),
    "stream_dead_letters": (SQ.stream_dead_letters, S.DEAD_LETTER_OUTPUT_SQL),
    "stream_accepted_outputs": (SQ.stream_accepted_outputs, S.UNIFIED_OUTPUT_SQL),
    "stream_quarantine": (SQ.stream_quarantine, S.PAYLOAD_QUARANTINE_SQL),
    "stream_late_records": (SQ.stream_late_records, S.LATE_ROWS_SQL),
    "stream_user_totals": (SQ.stream_user_totals, S.TOTAL_AMOUNT_BY_USER_SQL),
    "stream_failure_rate": (SQ.stream_failure_rate, S.FAILURE_RATE_PER_MINUTE_SQL),
    "redelivery_share_by_partition": (Q.redelivery_share_by_partition, S.REDELIVERY_SHARE_BY_PARTITION_SQL),
    "transaction_ledger_job": (RQ.transaction_ledger_job, S.TRANSACTION_LEDGER_SQL),
    "overcount_by_method": (RQ.overcount_by_method, S.OVERCOUNT_BY_METHOD_SQL),
    "declined_payment_followup": (RQ.declined_payment_followup, S.DECLINED_PAYMENT_FOLLOWUP_SQL),
    "double_charge_report": (RQ.double_charge_report, S.DOUBLE_CHARGE_SQL),
    "payer_velocity": (RQ.payer_velocity, S.PAYER_VELOCITY_SQL),
    "producer_clock_report": (RQ.producer_clock_report, S.PRODUCER_CLOCK_REPORT_SQL),
}

ROOTS = [os.environ.get("PAYRAIL_TEST_SCALE", "sf0.01"), "odd"]


def reference_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ROOTS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, scale):
    query, sql = CASES[name]
    root = os.path.join(data_dir(), scale)
    got = query(spark, root).collect()
    want = reference_rows(root, sql)
    problem = diff(got, want)
    assert not problem, problem
