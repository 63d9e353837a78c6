"""Incremental table jobs must produce the same rows regardless of load order, crashes or reruns."""

from datetime import date, datetime
from decimal import Decimal

from tests.support import (
    DAY,
    NEXT_DAY,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    stopping_at,
)
from tillroll.jobs import addresses, client_counts, expected_sql, rental_tables
from tillroll.plans.dumps.addresses import ADDRESS_FIELDS
from tillroll.plans.dumps.stores import sales_by_store
from tillroll.sources.tables import read_table, read_tables
from tillroll.storage import Folder


def dump(file_name, *lines):
    table = file_name.split("/")[0]
    return [(file_name, table, *line) for line in enumerate(lines, start=1)]


def make_address_line(address_id, street, day, fee=""):
    return f"{address_id},{street},,,,{fee},2022-01-{day:02d} 00:00:00.000000 +00:00"


def test_address_merge_handles_out_of_order_dumps_and_recovers_from_crash(
    spark, odd_dir, tmp_path
):
    lines_df = read_table(spark, odd_dir, "csv_lines")
    table = addresses.address_table(spark, str(tmp_path))
    addresses.merge_address_dumps(
        lines_df.filter("file_name LIKE '%08-08%'"), table.path
    )
    with stopping_at(Folder, "create"):
        addresses.merge_address_dumps(lines_df, table.path)
    for _ in range(2):
        addresses.merge_address_dumps(lines_df, table.path)
    assert len(table.steps()) == 2
    current_df = table.read().select(*ADDRESS_FIELDS)
    assert_matches_sql(current_df, odd_dir, expected_sql.CURRENT_ADDRESSES)


def test_late_arriving_file_of_merged_dump_is_not_skipped(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "csv_lines")
    table = addresses.address_table(spark, str(tmp_path))
    addresses.merge_address_dumps(
        lines_df.filter("file_name NOT LIKE '%00001.csv'"), table.path
    )
    addresses.merge_address_dumps(lines_df, table.path)
    current_df = table.read().select(*ADDRESS_FIELDS)
    assert_matches_sql(current_df, odd_dir, expected_sql.CURRENT_ADDRESSES)


def test_corrected_dump_with_same_line_count_replaces_original_rows(spark, tmp_path):
    first_dump = dump(
        "address/2022-08-01_0.csv", "header", make_address_line(1, "Old", 1)
    )
    second_dump = dump(
        "address/2022-08-08_0.csv",
        "header",
        make_address_line(1, "Slip", 2),
        make_address_line(2, "Slp", 2),
    )
    corrected_dump = dump(
        second_dump[0][0],
        "header",
        make_address_line(3, "Quay", 2),
        make_address_line(2, "Lane", 2),
    )
    extra_file = dump(
        "address/2022-08-08_1.csv", "header", "", make_address_line(4, "Road", 2)
    )
    for batch in (first_dump + second_dump, corrected_dump, extra_file):
        addresses.merge_address_dumps(make_df(spark, "csv_lines", batch), str(tmp_path))
    current_df = (
        addresses.address_table(spark, str(tmp_path))
        .read()
        .select("address_id", "address")
    )
    assert_same_rows(current_df, [(1, "Old"), (2, "Lane"), (3, "Quay"), (4, "Road")])


def test_address_history_merges_late_arriving_versions_and_recovers_from_crash(
    spark, tmp_path
):
    versions = [
        make_address_line(1, "A", 2, "1.0"),
        make_address_line(1, "A", 6, "1"),
        make_address_line(1, "C", 8),
    ]
    late_versions = [
        make_address_line(1, "A", 1, "1.00"),
        make_address_line(1, "B", 4),
        make_address_line(1, "A", 8, "1"),
    ]
    rows = dump("address/2022-08-01_0.csv", "header", *versions)
    lines_df = make_df(
        spark,
        "csv_lines",
        rows + dump("address/2022-08-08_0.csv", "header", *late_versions),
    )
    with stopping_at(Folder, "create", call=2):
        addresses.merge_address_history(lines_df, str(tmp_path))
    for _ in range(2):
        addresses.merge_address_history(lines_df, str(tmp_path))
    history = addresses.history_table(spark, str(tmp_path))
    periods_df = history.read().selectExpr(
        "address", "day(valid_from)", "day(valid_to)"
    )
    assert_same_rows(periods_df, [("A", 1, 4), ("B", 4, 6), ("A", 6, None)])
    assert len(history.steps()) == 2


def test_each_payment_is_attributed_to_at_most_one_store(spark):
    staff_lines = [
        "1,Ann,,,,7",
        "2,Bo,Lee,,,7",
        "2,Bo,Lee,,,8",
        "2,Cut,Off",
        "3,Cy,Roe,,,n/a",
    ]
    lines = dump(
        "staff/2022-08-01_0.csv", "id,first,last,address,email,store", *staff_lines
    )
    lines += dump("store/2022-08-01_0.csv", "id,manager", "7,1", "8,9", "x,2")
    paid_at = datetime(2022, 8, 31, 23)
    rows = [
        (n, 1, staff_id, 1, Decimal("0.10"), paid_at)
        for n, staff_id in enumerate([1, 2, 3, 4, None])
    ]
    rows += [rows[0], (8, 1, 1, 1, None, paid_at), (9, 1, 1, 1, Decimal(1), None)]
    sales_df = sales_by_store(
        make_df(spark, "payment", rows), make_df(spark, "csv_lines", lines)
    )
    month = date(2022, 8, 1)
    assert_same_rows(
        sales_df,
        [
            (7, month, "Ann ", 1, 0.1),
            (8, month, None, 1, 0.1),
            (None, month, None, 3, 0.3),
        ],
    )


def test_malformed_address_lines_are_quarantined_with_raw_text(spark, tmp_path):
    timestamp = "2022-01-20 07:00:00.000000 +00:00"
    errors_by_line = {
        "1,a": "field_count",
        f",a,,,,,{timestamp}": "missing_value",
        f"1,a,,x,,,{timestamp}": "bad_value",
    }
    lines = ["header", f"1,a,,,007,,{timestamp}", *errors_by_line]
    rows = [
        ("address/2022-08-01_0.csv", "address", *line)
        for line in enumerate(lines, start=1)
    ]
    table_dir = str(tmp_path / "table")
    quarantine_dir = str(tmp_path / "quarantine")
    for _ in range(2):
        addresses.load_address_lines(
            make_df(spark, "csv_lines", rows), table_dir, quarantine_dir
        )
    quarantine_df = addresses.address_quarantine_table(spark, quarantine_dir).read()
    assert_same_rows(quarantine_df.select("line_text", "fault"), errors_by_line.items())
    valid_df = addresses.address_lines_table(spark, table_dir).read()
    assert_same_rows(valid_df.select("line_no", "postal_code"), [(2, "007")])


def test_category_revenue_resumes_mid_month_and_recovers_from_crash(
    spark, odd_dir, tmp_path
):
    payment_df = read_table(spark, odd_dir, "payment")
    static_tables = read_tables(
        spark, odd_dir, "rental", "inventory", "film_category", "category"
    )

    def refresh(df):
        return rental_tables.refresh_category_revenue(df, *static_tables, str(tmp_path))

    refresh(payment_df.filter("last_update <= TIMESTAMP_NTZ'2022-06-03 00:00:00'"))
    with stopping_at(Folder, "create", call=2):
        refresh(payment_df)
    for _ in range(2):
        assert_matches_sql(
            refresh(payment_df), odd_dir, expected_sql.MONTHLY_CATEGORY_REVENUE
        )


def test_payments_with_equal_or_earlier_timestamps_are_not_lost(spark, tmp_path):
    static_tables = [
        make_df(spark, "rental", [(1, None, 1)]),
        make_df(spark, "inventory", [(1, 1)]),
        make_df(spark, "film_category", [(1, 1)]),
        make_df(spark, "category", [(1, "Heist")]),
    ]

    def refresh_counts(*timestamps):
        rows = [(n, 1, 1, 1, Decimal(1), ts, ts) for n, ts in enumerate(timestamps)]
        payment_df = make_df(spark, "payment", rows)
        totals_df = rental_tables.refresh_category_revenue(
            payment_df, *static_tables, str(tmp_path)
        )
        return {row.month_start.month: row.payments for row in totals_df.collect()}

    june = datetime(2022, 6, 9)
    may = datetime(2022, 5, 9)
    assert refresh_counts(june) == {6: 1}
    assert (
        refresh_counts(june, june, may)
        == refresh_counts(june, june, may)
        == {5: 1, 6: 2}
    )
    assert refresh_counts(june) == {5: 1, 6: 1}
    assert len(rental_tables.category_revenue_table(spark, str(tmp_path)).steps()) == 4


def test_late_rentals_and_category_changes_refresh_affected_months(spark, tmp_path):
    may = datetime(2022, 5, 9)
    june = datetime(2022, 6, 9)
    large_id = 10**9
    rows = [
        (1, 1, 1, 1, Decimal(1), may, may),
        (2, 1, 1, large_id, Decimal(1), june, june),
    ]

    def refresh(rental_ids, category_id):
        totals_df = rental_tables.refresh_category_revenue(
            make_df(spark, "payment", rows),
            make_df(
                spark, "rental", [(rental_id, None, 1) for rental_id in rental_ids]
            ),
            make_df(spark, "inventory", [(1, 1)]),
            make_df(spark, "film_category", [(1, category_id)]),
            make_df(spark, "category", [(1, "Heist"), (2, "Noir")]),
            str(tmp_path),
        )
        commits = rental_tables.category_revenue_table(spark, str(tmp_path)).steps()
        return sorted(
            (r.month_start.month, r.category_name) for r in totals_df.collect()
        ), len(commits)

    assert refresh([1], 1) == ([(5, "Heist")], 2)
    assert refresh([1, large_id], 1) == ([(5, "Heist"), (6, "Heist")], 3)
    assert refresh([1, large_id], 2) == ([(5, "Noir"), (6, "Noir")], 5)


def test_rental_facts_apply_corrected_dates_without_duplicates(
    spark, empty_dir, tmp_path
):
    table_names = ("inventory", "film", "film_category", "category", "payment")
    other_tables = read_tables(spark, empty_dir, *table_names)
    original_rows = [(1, datetime(2022, 8, 9)), (2, None)]
    corrected_rows = [(1, datetime(2022, 8, 10)), (2, datetime(2022, 8, 10))]
    for rows in (original_rows, corrected_rows):
        rental_tables.publish_rental_facts(
            make_df(spark, "rental", rows), *other_tables, str(tmp_path)
        )
    facts_df = rental_tables.fact_table(spark, str(tmp_path)).read()
    assert_same_rows(
        facts_df.select("rental_id", "month", "day"), [(1, "08", "10"), (2, "08", "10")]
    )


def test_client_sketches_are_stored_incrementally_by_day(spark, tmp_path):
    batches = [
        [(1, DAY, "Old")],
        [(1, DAY, ""), (2, DAY, "Ann")],
        [(1, NEXT_DAY, None)],
    ]
    for rows in batches:
        client_counts.store_client_sketches(
            make_df(spark, "purchase_archive", rows), str(tmp_path)
        )
    sketches_df = client_counts.client_sketch_table(spark, str(tmp_path)).read()
    assert_same_rows(
        client_counts.estimate_rolling_clients(sketches_df),
        [(DAY, 2, 2), (NEXT_DAY, 0, 2)],
    )
