from pathlib import Path
from urllib.parse import urlparse

from riskframe.session import map_concurrently
from riskframe.sources.lending import Inputs, Table
from riskframe.sources.tables import ParsedCsvCache
from tests.support import assert_rows


def test_csv_cache_shares_one_copy_per_schema_and_cleans_up_on_exit(spark, tmp_path):
    def read_loans(schema):
        with Inputs(spark, str(tmp_path), copies=cache) as inputs:
            return inputs.read(Table("loans", schema))

    (tmp_path / "loans.csv").write_text("id,due\n1,02\n")
    with ParsedCsvCache(spark) as cache:
        first_df, second_df, string_df = map_concurrently(
            spark, read_loans, ["due double", "due bigint, DUE double", "due string"]
        )
        assert first_df.inputFiles() == second_df.inputFiles() != string_df.inputFiles()
        assert_rows(second_df, [(1, 2.0)])
        assert_rows(string_df, [(1, "02")])
    assert not any(
        Path(urlparse(file).path).exists()
        for file in first_df.inputFiles() + string_df.inputFiles()
    )
