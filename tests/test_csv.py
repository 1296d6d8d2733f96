"""Tests for CSV ingestion. All lines are synthetic, and the corrupt ones are intentional."""

import csv
import io
import random
from collections import Counter

from tests.awkward_data import FILE_NAMES
from tests.builders import ORDER_HEADER, make_df
from tests.support import (
    collect_multiset,
    day,
    collect_dict,
    get_physical_plan,
    settings,
)
from tillhouse import schemas
from tillhouse.sources.csv_files import ingest_csv, parse_lines, read_csv, read_lines
from tillhouse.sources.header_intake import HeaderMappedIngestion
from tillhouse.sources.inference import infer_types
from tillhouse.sources.line_archive import archived_names, unpack_files, with_file_name
from tillhouse.storage.table import Table

VALID_LINE = "7,C1,Leeds,P1,2,2026-01-05"


def test_malformed_lines_report_first_parse_error(spark):
    expected_errors = {
        VALID_LINE: None,
        '"+007","C1","","P1","02","2024-02-29"': None,
        ",,,,,": None,
        "7,C1,Leeds,P1,2": "malformed_line",
        f"{VALID_LINE},": "malformed_line",
        '7,C1,"Leeds,P1,2,2026-01-05': "malformed_line",
        '7,C1,Le"eds,P1,2,2026-01-05': "malformed_line",
        '7,C1,"Le"eds,P1,2,2026-01-05': "malformed_line",
        "9223372036854775808,C1,Leeds,P1,two,2026-01-05": "malformed_order_id",
        "7,C1,Leeds,P1, 2,2026-01-05": "malformed_quantity",
        "7,C1,Leeds,P1,2147483648,2026-01-05": "malformed_quantity",
        "7,C1,Leeds,P1,2,2026-02-29": "malformed_order_date",
        "7,C1,Leeds,P1,2,2026-1-5": "malformed_order_date",
    }
    lines_df = make_df(
        spark,
        "original string, line_text string",
        [(line, line) for line in expected_errors],
    )
    assert collect_dict(
        parse_lines(lines_df, schemas.ORDER), "original", "parse_error", "line_text"
    ) == {line: (error, error and line) for line, error in expected_errors.items()}


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(3)
    records = [
        tuple("".join(rng.choices('",\\ aü😀', k=rng.randrange(5))) for _ in "abc")
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records[:250])
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(records[250:])
    lines_df = make_df(
        spark, "line_text string", [(line,) for line in buffer.getvalue().splitlines()]
    )
    parsed_df = parse_lines(
        lines_df, schemas.build_schema(**dict.fromkeys("abc", schemas.TEXT))
    )
    assert collect_multiset(parsed_df, *"abc") == Counter(
        tuple(field or None for field in record) for record in records
    )


def test_only_first_line_is_treated_as_header(spark, tmp_path, folder):
    (tmp_path / "unix.csv").write_bytes(
        f"{ORDER_HEADER}\n{VALID_LINE}\n\n{ORDER_HEADER}\n  \n".encode()
    )
    (tmp_path / "windows.csv").write_bytes(f"﻿{ORDER_HEADER}\r\n{VALID_LINE}".encode())
    (tmp_path / "header.csv").write_bytes(ORDER_HEADER.encode())
    staged_df = ingest_csv(f"{tmp_path}/*.csv", schemas.ORDER, Table(spark, folder))
    assert collect_multiset(staged_df, "order_date", "parse_error", "line_text") == {
        (day("2026-01-05"), None, None): 2,
        (None, "malformed_order_id", ORDER_HEADER): 1,
        (None, "malformed_line", "  "): 1,
    }


def test_file_split_across_partitions_keeps_all_lines(spark, tmp_path):
    lines = (f"{order_id},C1,Leeds,P1,2,2026-01-05" for order_id in range(300))
    (tmp_path / "orders.csv").write_text("\n".join([ORDER_HEADER, *lines]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        order_ids = collect_multiset(
            read_csv(spark, str(tmp_path), schemas.ORDER), "order_id"
        )
    assert order_ids == {(order_id,): 1 for order_id in range(300)}


def test_filters_on_parsed_columns_do_not_reparse_lines(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(f"{ORDER_HEADER}\n{VALID_LINE}")
    orders_df = read_csv(spark, str(tmp_path), schemas.ORDER)
    filtered_df = orders_df.filter("order_id > 5 AND parse_error IS NULL")
    assert (
        get_physical_plan(filtered_df).count("split(")
        == get_physical_plan(orders_df).count("split(")
        > 0
    )


def test_unpacking_archive_preserves_lines_and_file_names(spark, folder):
    archived_lines = [
        (name, line_number, f"line {line_number}")
        for name in [*FILE_NAMES, "zürich.csv"]
        for line_number in range(1, 9)
    ]
    archive_df = make_df(spark, schemas.ARCHIVED_LINES, archived_lines)
    lines_df = read_lines(
        spark, unpack_files(archive_df, schemas.ORDER, folder, lines_per_part=4)
    )
    restored_df = with_file_name(lines_df, archived_names(archive_df)).select(
        "file_name", "line_text"
    )
    assert collect_multiset(restored_df) == {
        (name, text): 1 for name, line_number, text in archived_lines if line_number > 1
    }


def test_columns_are_mapped_by_header_name_per_file(each_session, folder):
    lines_by_file = {
        "standard": [
            'Product_ID,"product_name",category,unit_price',
            "P1,Hose,Garden,10",
            "P2,Saw,Tools,ten",
        ],
        "reordered": [
            "unit_price,note,category,product_id,product_name",
            '4,"a,b",Toys,P3,Kite',
            "4,Toys,P3,Kite",
        ],
        "twice": ["product_id,product_name,category,unit_price,category", "P4,a,b,1,b"],
        "padded": [" product_id,product_name,category,unit_price"],
        "заказы_" * 28: [None, "P5,a,b,1"],
    }
    archived_lines = [
        (name, line_number, text)
        for name, lines in lines_by_file.items()
        for line_number, text in enumerate(lines, 1)
        if text
    ]
    ingestion = HeaderMappedIngestion(each_session, folder, schemas.PRODUCT)
    null_fields = (None,) * 4
    assert collect_multiset(
        ingestion.take_in_archive(
            make_df(each_session, schemas.ARCHIVED_LINES, archived_lines)
        )
    ) == {
        ("standard", "standard", "P1", "Hose", "Garden", 10.0, True): 1,
        ("standard", "standard", "P2", "Saw", "Tools", None, False): 1,
        ("reordered", "reordered", "P3", "Kite", "Toys", 4.0, True): 1,
        ("reordered", "reordered", *null_fields, False): 1,
        ("twice", "unusable", *null_fields, False): 1,
        ("заказы_" * 28, "unusable", *null_fields, False): 1,
    }
    assert set(
        collect_dict(ingestion.odd_headers.read(), "file_name", "header_status")
    ) == set(lines_by_file) - {"standard"}
    assert collect_dict(ingestion.quarantine.read(), "line_text", "parse_error") == {
        "P2,Saw,Tools,ten": "malformed_unit_price",
        "4,Toys,P3,Kite": "malformed_line",
        "P4,a,b,1,b": "unusable_header",
        "P5,a,b,1": "unusable_header",
    }


def test_single_type_mismatch_is_reported_as_schema_drift(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(
        f"{ORDER_HEADER}\n7,1,,P1,2,2026-01-05\n3000000000,2,,P1,2.5,2026-01-06\nx"
    )
    inferred_df = infer_types(read_lines(spark, str(tmp_path)), schemas.ORDER)
    assert collect_dict(inferred_df, "column_name", "inferred_type", "drifted") == {
        "order_id": ("bigint", False),
        "customer_id": ("int", False),
        "customer_city": ("string", False),
        "product_id": ("string", False),
        "quantity": ("double", True),
        "order_date": ("date", False),
    }
