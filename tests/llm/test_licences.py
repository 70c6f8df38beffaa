import textwrap

from riskframe.llm.licence_texts import FULL_TEXTS
from riskframe.llm.licences import scan_licences
from riskframe.llm.queries import scan_document_licences
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]


def test_matching_ignores_formatting_copyright_and_spelling_but_not_wording(spark):
    # The copyright holders are fictional.
    reformatted = (
        MIT.upper()
        .replace("SUBLICENSE", "sub-licence")
        .replace(" AND ", " & ")
        .replace('"', "“")
    )
    commented = textwrap.indent(textwrap.fill(MIT, 40), " * ")
    bsd_variant = (
        BSD.replace("1.", "(a)")
        .replace("2.", "*")
        .replace("3.", "iii.")
        .replace("holder", "owner")
    )
    cases = [
        (
            f"The MIT License (MIT)\r\n\r\nCopyright (c) 2019-2021 A. Nobody\r\n\r\n{reformatted}",
            ["MIT"],
            True,
        ),
        (f"/* © Nobody Ltd\n{commented}\n */", ["MIT"], True),
        (
            f"Copyright 2001 Nobody\nAll rights reserved.\n\n{bsd_variant}",
            ["BSD-3-Clause"],
            True,
        ),
        (MIT.replace("free of charge", "for a fee"), [], False),
        (f"{MIT} Not for military use.", [], False),
        (
            f"{generate_text(1, 30)}\n\n{commented}\n\n{generate_text(2, 30)}",
            ["MIT"],
            False,
        ),
        (
            "Text.\nLicenced under CC BY-NC 4.0.\nreleased under the MIT license",
            ["CC-BY-NC-4.0", "MIT"],
            False,
        ),
        ("Not released under the MIT License.", [], False),
    ]
    actual = scan_licences(
        create_documents_df(
            spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
        )
    )
    assert_rows(actual, [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)])


def test_handles_edge_cases_with_custom_catalogue(spark, as_if_huge):
    entries = [
        ("A", "Do as you like"),
        ("B", "do as you like!"),
        ("B", "Do as you like"),
        ("C", None),
        (None, "one"),
    ]
    catalogue = create_documents_df(spark, entries, "licence string, text string")
    licensed_rows = [
        (None, "DO AS YOU LIKE"),
        (1, "do as\nyou like"),
        (1, "do as\nyou like"),
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, [*enumerate(EDGE_CASE_TEXTS), *licensed_rows]),
        "licence",
        "digest",
        "document",
    )
    expected = [(doc_id, [], False) for doc_id in range(len(EDGE_CASE_TEXTS))] + [
        (row[0], ["A", "B"], True) for row in licensed_rows
    ]
    assert_rows(scan_licences(docs, catalogue), expected)
    assert scan_licences(create_documents_df(spark, []), catalogue).collect() == []


def test_query_finds_licence_notices_without_python_udfs(
    spark, data_dir, duck, executed_plans
):
    actual = (
        scan_document_licences(spark, data_dir)
        .where("contains(licence, 'MIT')")
        .select("doc_id")
    )
    has_notice = (
        "list_contains(string_split(text, chr(10)), 'Released under the MIT License.')"
    )
    expected = duck.sql(f"SELECT doc_id FROM documents WHERE {has_notice}").fetchall()
    assert expected
    assert_rows(actual, expected)
    assert_no_python_udfs(executed_plans())
