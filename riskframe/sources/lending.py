"""Names, schemas, relationships and readers for the lending input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe.functions.sql_text import quote_identifier
from riskframe.operators.columns import ORIGIN, union_train_test
from riskframe.operators.features import APPLICATION, History
from riskframe.session import map_concurrently
from riskframe.sources.deliveries import LINE_SCHEMA
from riskframe.sources.folders import hash_file_metadata
from riskframe.sources.tables import ParsedCsvCache, find_input, read_table

# Schemas of the standard tables, for CSV files and streams. Parquet tables use their embedded schemas.
APPLICATION_SCHEMA = (
    "sk_id_curr bigint, target bigint, applied_on string, contract_kind string, income_kind string, "
    "schooling string, occupation string, region_name string, employer string, officer_note string, "
    "owns_home boolean, dependants bigint, amt_income double, amt_credit double, amt_annuity double, "
    "amt_goods double, days_birth bigint, days_employed bigint, days_at_address bigint, car_age bigint, "
    "living_area double, region_rating bigint, enquiries_year bigint, "
    "ext_risk_1 double, ext_risk_2 double, ext_risk_3 double"
)
TEMPLATE_SCHEMA = "sk_id_curr bigint, target double"
BUREAU_SCHEMA = (
    "sk_id_curr bigint, sk_id_bureau bigint, status string, credit_kind string, lender string, "
    "days_credit bigint, days_end bigint, days_overdue bigint, amt_credit double, amt_debt double, "
    "amt_annuity double, days_reported bigint"
)
CARD_SCHEMA = (
    "sk_id_prev bigint, sk_id_curr bigint, months_balance bigint, amt_balance double, amt_limit double, "
    "amt_drawn double, amt_paid double, cnt_drawings bigint, status string, dpd bigint, days_reported bigint"
)
POS_SCHEMA = (
    "sk_id_prev bigint, sk_id_curr bigint, months_balance bigint, cnt_instalment bigint, "
    "cnt_remaining bigint, amt_due double, loan_state string, dpd bigint, days_reported bigint"
)
PREVIOUS_SCHEMA = (
    "sk_id_prev bigint, sk_id_curr bigint, contract_kind string, status string, reject_reason string, "
    "seller string, amt_asked double, amt_credit double, amt_annuity double, rate_down double, "
    "cnt_instalment bigint, days_decision bigint"
)

KEY = "sk_id_curr"
LOAN_KEY = "sk_id_prev"
LABEL = "target"


class Table(NamedTuple):
    """An input table definition, with alternative file names in ``other_names``.

    CSV types not declared in ``schema`` are inferred. Columns listed in ``schema`` or ``columns`` are matched
    case-insensitively and renamed to the declared casing. See ``History`` for ``inner_key``.
    """

    name: str
    schema: str | None = None
    inner_key: str | None = None
    other_names: tuple[str, ...] = ()
    columns: tuple[str, ...] = ()

    def declaring(self, types: Mapping[str, str | None]) -> Table:
        """Return a copy with the given columns added, extending the schema for those that specify a type."""
        declarations = [
            self.schema,
            *(
                f"{quote_identifier(name)} {dtype}"
                for name, dtype in types.items()
                if dtype
            ),
        ]
        return self._replace(
            schema=", ".join(filter(None, declarations)) or None,
            columns=(*self.columns, *types),
        )


BUREAU = Table("bureau", BUREAU_SCHEMA)
CARD = Table("credit_card_balance", CARD_SCHEMA)
POS = Table(
    "pos_cash_balance", POS_SCHEMA, LOAN_KEY, ("posCashBalance", "POS_CASH_balance")
)
PREVIOUS = Table("previous_application", PREVIOUS_SCHEMA)
DELIVERED_LINES = Table("application_csv", LINE_SCHEMA)


@dataclass(frozen=True)
class Layout:
    """The tables and key columns used by the jobs. History tables are joined in the order given."""

    key: str = KEY
    label: str = LABEL
    train: Table = Table("application_train", APPLICATION_SCHEMA)
    test: Table = Table("application_test", APPLICATION_SCHEMA)
    template: Table = Table("sample_submission", TEMPLATE_SCHEMA)
    histories: tuple[Table, ...] = (BUREAU, CARD, POS, PREVIOUS)

    @property
    def tables(self) -> tuple[Table, ...]:
        """All tables in the layout."""
        return self.train, self.test, self.template, *self.histories

    @property
    def score(self) -> str:
        """The name of the score column in output files."""
        return f"{self.label}_oof"


STANDARD_LAYOUT = Layout()


@dataclass
class Inputs:
    """Lazily loaded input tables from one folder, stored as Parquet or CSV with headers.

    CSV tables are parsed once and cached in the shared folder. The cache is deleted on context exit.
    If a cache is passed as ``copies``, it is used instead and the caller is responsible for cleanup.
    """

    spark: SparkSession
    folder: str
    layout: Layout = STANDARD_LAYOUT
    copies: ParsedCsvCache | None = None
    _opened: dict[Table, DataFrame] = field(
        default_factory=dict, init=False, repr=False
    )

    def __post_init__(self) -> None:
        self._own_copies = ParsedCsvCache(self.spark)

    def __enter__(self) -> Inputs:
        return self

    def __exit__(self, *_: object) -> None:
        self._own_copies.discard()

    def read(self, table: Table) -> DataFrame:
        """Read a table from the folder, normalizing known column names to the layout's casing."""
        declared_columns = (
            StructType.fromDDL(table.schema).names if table.schema else []
        )
        known_columns = [
            *declared_columns,
            *table.columns,
            table.inner_key,
            self.layout.key,
            self.layout.label,
        ]
        canonical_names = {name.lower(): name for name in known_columns if name}
        df = self._open(table)
        names = [canonical_names.get(name.lower(), name) for name in df.columns]
        return df if names == df.columns else df.toDF(*names)

    def as_spelled_in(self, table: Table, df: DataFrame) -> DataFrame:
        """Rename columns to match an input table's casing. The label defaults to uppercase if the key is uppercase."""
        key, label = self.layout.key, self.layout.label
        source_names = {name.lower(): name for name in self._open(table).columns}
        label = source_names.setdefault(
            label.lower(),
            label.upper() if source_names[key.lower()].isupper() else label,
        )
        source_names.setdefault(self.layout.score.lower(), Layout(label=label).score)
        return df.toDF(*(source_names.get(name.lower(), name) for name in df.columns))

    def signature(self) -> int | None:
        """Return a fingerprint that changes whenever a file in any table is added, removed or rewritten."""
        return hash_file_metadata(
            self.spark, [self._path(table) for table in self.layout.tables]
        )

    def history(self, table: Table) -> History:
        """Read a table as a ``History``."""
        return History(table.name, self.read(table), table.inner_key)

    @cached_property
    def train(self) -> DataFrame:
        """The labelled applications."""
        return self.read(self.layout.train)

    @cached_property
    def test(self) -> DataFrame:
        """The applications to score."""
        return self.read(self.layout.test)

    @cached_property
    def template(self) -> DataFrame:
        """The submission template, which defines the keys and columns for test scores."""
        return self.read(self.layout.template)

    @cached_property
    def applications(self) -> DataFrame:
        """The union of train and test applications, with ``origin`` identifying the source."""
        return union_train_test(self.train, self.test, self.layout.label)

    @cached_property
    def histories(self) -> list[History]:
        """All history tables, in join order."""
        return map_concurrently(self.spark, self.history, self.layout.histories)

    def by_source(self) -> dict[str, DataFrame]:
        """Return the application and history DataFrames, keyed by their vocabulary source names."""
        history_dfs = {history.name: history.rows for history in self.histories}
        return {APPLICATION: self.applications.drop(ORIGIN), **history_dfs}

    def _path(self, table: Table) -> str:
        return find_input(self.spark, self.folder, [table.name, *table.other_names])

    def _open(self, table: Table) -> DataFrame:
        if table not in self._opened:
            path = self._path(table)
            if path.endswith(".csv"):
                self._opened[table] = (self.copies or self._own_copies).load(
                    path, table.schema
                )
            else:
                self._opened[table] = read_table(self.spark, path)
        return self._opened[table]
