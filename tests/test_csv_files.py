import itertools
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from riskframe.errors import InputError
from riskframe.functions.csv_text import MISSING_TOKENS
from riskframe.plans.features import profile_csv_history
from riskframe.sources.csv_files import read_csv, write_csv
from riskframe.sources.tables import load_csv
from tests import samples
from tests.support import assert_rows, get_physical_plan


def write_csv_file(tmp_path, text):
    path = tmp_path / "table.csv"
    path.write_bytes(text.encode())
    return str(path)


def test_types_are_inferred_from_all_values(spark, tmp_path):
    text = "whole,gap,empty,day,token,flag,huge,late\n1,1,,2020-01-01,NA,True,1,1\n"
    text += "2,,,2020-01-02,3,false,99999999999999999999, 2\n"
    df = read_csv(spark, write_csv_file(tmp_path, text))
    assert [
        dtype for _, dtype in df.dtypes
    ] == "bigint bigint double string bigint boolean double string".split()
    assert df.first() == (1, 1, None, "2020-01-01", None, True, 1.0, "1")


def test_declared_types_are_matched_by_name_and_enforced(spark, tmp_path):
    path = write_csv_file(tmp_path, "b,a\n007,x\n")
    assert_rows(read_csv(spark, path, "a string, b string, absent int"), [("007", "x")])
    with pytest.raises(PySparkException, match="Not a double in column a: x"):
        read_csv(spark, path, "a double").collect()


def test_only_selected_columns_are_cast(spark, tmp_path):
    df = read_csv(
        spark,
        write_csv_file(tmp_path, "ID,note,TARGET\n1,x,0\n"),
        "note double",
        columns=["id", "target"],
    )
    assert df.columns == ["id", "target"] and "column note" not in get_physical_plan(df)
    assert_rows(df, [(1, 0)])


# These synthetic records are intentionally malformed.
@pytest.mark.parametrize(
    "record, problem",
    [
        ('2,"open,2,true', "Broken quoting"),
        ('2,"open,2,true\n3,"again,3,true', "Broken quoting"),
        ('2,5" by 7",2,true', "Broken quoting"),
        ("2,Smith, John,2,true", "Not 4 fields"),
        ("2,short", "Not 4 fields"),
        (" 2 ,x,2,true", "Not a bigint in column ID"),
        ("2,x,12d,true", "Not a double in column AMOUNT"),
        ("2,x,2,yes", "Not a boolean in column OWNER"),
    ],
)
def test_malformed_record_raises_error_with_file_name(spark, tmp_path, record, problem):
    path = write_csv_file(
        tmp_path, f"ID,NOTE,AMOUNT,OWNER\n1,a,1,true\n{record}\n9,z,9,false\n"
    )
    with pytest.raises(InputError, match=f"(?s){problem}.*table.csv"):
        load_csv(
            spark,
            path,
            str(tmp_path / "parsed"),
            "id bigint, note string, amount double, owner boolean",
        )


def test_headers_must_match_and_only_first_line_is_treated_as_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n\nx,y\n")
    (tmp_path / "b.csv").write_text("\ufeffx,y\r\np,q")
    assert_rows(read_csv(spark, str(tmp_path)), [("x", "y"), ("p", "q")])
    (tmp_path / "c.csv").write_text("y,x\n")
    with pytest.raises(InputError, match="same header"):
        read_csv(spark, str(tmp_path))


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("note", ["plain", "two\nlines"])
def test_reads_lf_and_crlf_line_endings(spark, tmp_path, end, note):
    assert_rows(
        read_csv(
            spark, write_csv_file(tmp_path, f'note,n{end}"{note}",1{end}x,2{end}')
        ),
        [(note, 1), ("x", 2)],
    )


def test_large_file_without_multiline_records_is_split_into_partitions(spark, tmp_path):
    path = write_csv_file(tmp_path, "id,note\n" + '1,"a, ""b"""\n' * 800_000)
    assert read_csv(spark, path, "id bigint, note string").rdd.getNumPartitions() > 1


def test_file_with_multiline_records_is_split_into_partitions(
    spark, tmp_path, many_partitions
):
    rows = [
        (row_id, '1,"\n' * (row_id % 4) + "x" + "\n2,y" * 2000 * (row_id == 500))
        for row_id in range(2000)
    ]
    text = "id,note\n" + "".join(
        '{},"{}"\n'.format(row_id, note.replace('"', '""')) for row_id, note in rows
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        df = read_csv(spark, write_csv_file(tmp_path, text), "id bigint, note string")
        actual = df.selectExpr("*", "spark_partition_id() AS task").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows([row[:2] for row in actual], rows)
    assert len({row.task for row in actual}) > 8


@pytest.mark.parametrize("alphabet", ['a",\\ #', 'a",\\ \n\r'])
def test_round_trip_preserves_text(spark, tmp_path, alphabet):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    texts += [text for text in samples.EDGE_CASE_TEXTS if "\n" not in (text or "")] + [
        "x" * 50_000
    ]
    df = spark.createDataFrame(
        [(text, row_id, text) for row_id, text in enumerate(texts)],
        "a string, id int, b string",
    )
    expected = [
        (None, row_id, None) if text in MISSING_TOKENS else (text, row_id, text)
        for row_id, text in enumerate(texts)
    ]
    assert_rows(read_csv(spark, write_csv(df, str(tmp_path)), df.schema), expected)


def test_round_trip_preserves_numeric_precision(spark, tmp_path):
    rows = [
        (2**63 - 1, 0.1 + 0.2),
        (-(2**63), 5e-324),
        (1, 1.7976931348623157e308),
        (2, float("-inf")),
        (None, 1e22),
    ]
    df = spark.createDataFrame([*rows, (3, samples.NAN)], "whole bigint, part double")
    assert set(read_csv(spark, write_csv(df, str(tmp_path)), df.schema).collect()) == {
        *rows,
        (3, None),
    }


def test_rerun_replaces_output_without_deleting_previous_files(spark, tmp_path):
    first_path = write_csv(spark.range(5), str(tmp_path))
    write_csv(spark.range(2), str(tmp_path))
    assert_rows(read_csv(spark, str(tmp_path)), [(0,), (1,)])
    assert list(Path(first_path).glob("*.csv"))


def test_profiled_column_with_missing_tokens_stays_numeric(spark, tmp_path):
    path = write_csv_file(tmp_path, "loan,id,due\n1,1,10\n1,1,NA\n2,1,30.0\n,1,99\n")
    assert_rows(
        profile_csv_history(spark, path, "id", "loan", str(tmp_path / "out")),
        [(1, 20, 1, 20, 20)],
    )


def test_schema_inference_does_not_add_a_scan(spark, tmp_path, executed_plans):
    path = write_csv_file(tmp_path, 'loan,id,state\n1,1,"a,b"\n\n')
    profile_csv_history(spark, path, "id", "loan", str(tmp_path / "out"))
    assert (
        sum(
            "Scan text" in plan and "CollectLimit" not in plan
            for plan in executed_plans()
        )
        == 2
    )


# Synthetic files with null keys, duplicates, edge-case values, no records, and a quoted line that looks like a record.
@pytest.mark.parametrize(
    "files, types, rows",
    [
        (
            ["+07,1\n,NA\n,NA\n", "", '\r\n"2",.5e1\r\n'],
            "bigint double",
            [(7, 1.0), *[(None, None)] * 2, (2, 5.0)],
        ),
        (
            ["tRue,1\n", "FALSE,Infinity\n"],
            "boolean string",
            [(True, "1"), (False, "Infinity")],
        ),
        ([""], "double double", []),
        (['1,"x\ny,z\n"\n'], "bigint string", [(1, "x\ny,z\n")]),
        (["1,2\nid,due\n"], "string string", [("1", "2"), ("id", "due")]),
    ],
)
def test_types_are_inferred_across_all_files(spark, tmp_path, files, types, rows):
    for index, text in enumerate(files):
        (tmp_path / f"{index}.csv").write_bytes(f"id,due\n{text}".encode())
    df = read_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == types.split()
    assert_rows(df, rows)


# These synthetic records are intentionally malformed.
@pytest.mark.parametrize(
    "record, problem", [("2", "Not 2 fields"), ('2,5" by 7"', "Broken quoting")]
)
def test_schema_inference_fails_on_malformed_record(spark, tmp_path, record, problem):
    with pytest.raises(PySparkException, match=problem):
        read_csv(spark, write_csv_file(tmp_path, f"id,note\n1,a\n{record}\n"))
