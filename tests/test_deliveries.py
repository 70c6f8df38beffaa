import itertools

from riskframe.plans.deliveries import ApplicationTable, ingest
from riskframe.sources.deliveries import infer_file_schemas, parse_lines, scan_columns
from riskframe.sources.tables import read_table
from tests import brute_force
from tests.samples import DELIVERY_LAYOUT, DELIVERY_SCHEMA, create_delivery_lines_df
from tests.support import assert_rows


def test_record_splitting_matches_reference_parser(spark):
    suffixes = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a",\n', repeat=length)
    ]
    lines_df = create_delivery_lines_df(
        spark, (1, ["id,a,b,c", *(f"1,{suffix}" for suffix in suffixes)])
    )
    parsed_df = parse_lines(
        lines_df,
        "id bigint, target bigint, a string, b string, c string",
        "id",
        "target",
    )
    expected = []
    for suffix in suffixes:
        fields = brute_force.split_record(suffix)
        error = "quoting" if fields is None else "fields" if len(fields) > 3 else None
        values = [] if error else [field or None for field in fields]
        expected.append((f"1,{suffix}", error, *(values + [None] * 3)[:3]))
    assert_rows(parsed_df.select("line_text", "problem", "a", "b", "c"), expected)


def test_reports_first_error_per_line(spark):
    # Synthetic lines, intentionally malformed.
    expected_errors = {
        'x,1,"open': "quoting",
        "x,1,2,true,surplus": "fields",
        ",5,1.2.3": "type",
        "9223372036854775808,0": "type",
        "1.0,0": "type",
        " 1,0": "type",
        '"1\n",0': "type",
        "1,0,1d": "type",
        "1,0,inf": "type",
        "1,0,,yes": "type",
        "NULL,5": "key",
        "1,2": "label",
        '+1,"NA",.5E-3,TRUE': None,
        "1": None,
    }
    parsed_df = parse_lines(
        create_delivery_lines_df(
            spark, (1, ["id,target,amount,owner", "", *expected_errors])
        ),
        DELIVERY_SCHEMA,
        "id",
        "target",
    )
    assert dict(parsed_df.select("line_text", "problem").collect()) == expected_errors
    assert_rows(
        parsed_df.select("id", "target", "amount", "owner").distinct(),
        [(None,) * 4, (1, None, None, None), (1, None, 0.0005, True)],
    )


def test_long_fields_are_not_truncated(spark):
    note = 'a ""quoted"" \\ word,\n' * 20_000
    (row,) = parse_lines(
        create_delivery_lines_df(spark, (1, ['"note",id', f'"{note}",1'])),
        DELIVERY_SCHEMA,
        "id",
        "target",
    ).collect()
    assert row.note == note.replace('""', '"')


def test_infers_schema_per_file_including_header_only_files(spark):
    lines_df = create_delivery_lines_df(
        spark,
        (1, ["id,a,b", "1,2,true", "2,2.5", "x,y,z,surplus"]),
        (2, ["a,id", "1,true", "NA,1"]),
        (3, ["id"]),
    )
    assert_rows(
        infer_file_schemas(lines_df),
        [
            (1, 1, "id", "bigint", 2, 0),
            (1, 2, "a", "double", 2, 0),
            (1, 3, "b", "boolean", 1, 1),
            (2, 1, "a", "bigint", 1, 1),
            (2, 2, "id", "string", 2, 0),
            (3, 1, "id", "double", 0, 0),
        ],
    )


def test_scan_columns_ignores_unselected_columns(spark):
    lines_df = create_delivery_lines_df(
        spark, (1, ["amount,target,id", "oops,7,1", "1,x"]), (2, ["id", "2"])
    )
    assert_rows(
        scan_columns(lines_df, "id bigint, target bigint").drop("line_id"),
        [(1, 7), (None, None)],
    )


def test_ingest_is_idempotent(spark, tmp_path):
    for _ in range(2):
        ingest(
            create_delivery_lines_df(spark, (1, ["id,target", "1,0", "2,9"])),
            str(tmp_path),
            DELIVERY_LAYOUT,
        )
    assert_rows(read_table(spark, f"{tmp_path}/applications").select("id"), [(1,)])
    assert_rows(
        read_table(spark, f"{tmp_path}/quarantine").select("line_text", "problem"),
        [("2,9", "label")],
    )


def test_upsert_keeps_latest_delivery_regardless_of_merge_order(spark, tmp_path):
    existing_df = spark.createDataFrame(
        [(1, 0, "old", 1.0, True), (2, 0, "old", 2.0, True)], DELIVERY_SCHEMA
    )
    table = ApplicationTable(existing_df, str(tmp_path), DELIVERY_LAYOUT)
    newer_df = create_delivery_lines_df(
        spark,
        (9, ["id,target,note", "1,1,first", "1,1,second", "3,0,new", "2,,unlabelled"]),
    )
    older_df = create_delivery_lines_df(
        spark, (5, ["id,target,note", "1,0,late", "3,1,late"])
    )
    for lines_df, delivery_id in [
        (newer_df, "a"),
        (older_df, "b"),
        (newer_df, "a"),
        (newer_df, "resent"),
    ]:
        table.merge(lines_df, delivery_id)
    assert_rows(
        table.read().select("id", "target", "note", "amount", "outcome"),
        [
            (1, 1, "second", None, "updated"),
            (2, 0, "old", 2.0, "kept"),
            (3, 0, "new", None, "inserted"),
        ],
    )
