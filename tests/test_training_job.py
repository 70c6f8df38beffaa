import hashlib
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from riskframe.cli import main
from riskframe.plans.estimator import RiskClassifier
from riskframe.plans.training import TrainingRun, train
from riskframe.session import get_checkpoint_folder
from riskframe.sources.csv_files import read_csv
from riskframe.sources.folders import resolve_current_path, get_latest_version
from riskframe.sources.lending import Inputs, Layout, Table
from riskframe.sources.tables import read_table
from riskframe.training.settings import BoostingSettings
from tests.support import assert_rows, pairwise_auc

LAYOUT = Layout("ID", "TARGET", histories=(Table("payments", inner_key="LOAN"),))
SETTINGS = BoostingSettings(
    rounds=3, learning_rate=0.3, min_leaf_rows=10, feature_fraction=1
)


def write_input_files(folder, extra_lines=None):
    """Write synthetic CSV inputs whose label depends only on the payment history."""
    rng = np.random.default_rng(5)
    late = rng.integers(0, 30, 330)
    kinds = rng.choice(["Cash", '"Card, gold"', "", "NA"], 330)
    files = {
        "application_train": [
            "ID,TARGET,KIND",
            *(f"{n},{int(late[n] > 20)},{kinds[n]}" for n in range(300)),
        ],
        "application_test": ["KIND,ID", *(f"{kinds[n]},{n}" for n in range(300, 330))],
        "sample_submission": ["ID,TARGET", *(f"{n},0.5" for n in range(331, 300, -1))],
        "payments": [
            "LOAN,ID,LATE",
            *(
                f"{2 * n + k % 2},{n},{late[n] + k}"
                for n in range(330)
                for k in range(3)
            ),
        ],
    }
    for name, line in (extra_lines or {}).items():
        files[name].append(line)
    for name, lines in files.items():
        (folder / f"{name}.csv").write_text("\n".join(lines) + "\n")
    return str(folder)


@pytest.fixture(scope="module")
def input_folder(tmp_path_factory):
    return write_input_files(tmp_path_factory.mktemp("input"))


@pytest.fixture(scope="module")
def run(spark, input_folder, tmp_path_factory):
    output_folder = str(tmp_path_factory.mktemp("output"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("riskframe.plans.training.REPORT_EVERY", 2)
        return train(
            spark, input_folder, output_folder, SETTINGS, LAYOUT
        ), resolve_current_path(spark, output_folder)


def test_training_learns_history_signal_and_writes_reports(spark, run):
    scores_df, path = run
    pooled_auc = pairwise_auc(
        *zip(*scores_df.where("origin = 'train'").select("TARGET", "score").collect())
    )
    assert pooled_auc > 0.98
    assert_rows(
        read_table(spark, f"{path}/auc").where("fold = 0").select("n_rows", "auc"),
        [(300, pooled_auc)],
    )
    curve_df = read_table(spark, f"{path}/training_curve").select(
        "fold", "n_trees", "n_train", "n_valid"
    )
    assert_rows(
        curve_df,
        [(fold, n_trees, 240, 60) for fold in range(1, 6) for n_trees in (2, 3)],
    )
    assert read_table(spark, f"{path}/importance").count() == 5 * 5
    assert (
        read_table(spark, f"{path}/importance_report")
        .where("bar_no = 1")
        .first()
        .feature
        == "LATE_mean"
    )


def test_output_scores_are_joined_by_key(spark, run):
    scores_df, path = run
    oof_df = read_csv(spark, f"{path}/oof_scores")
    assert oof_df.columns == ["ID", "TARGET", "TARGET_oof"]
    assert_rows(
        oof_df, scores_df.where("origin = 'train'").select("ID", "TARGET", "score")
    )
    matched_rows = scores_df.where("ID > 300").select("ID", "score").collect()
    assert_rows(
        read_csv(spark, f"{path}/submission"), [*matched_rows, (330, None), (331, None)]
    )
    assert_rows(
        read_table(spark, f"{path}/submission_unmatched"),
        [(300, "applications"), (330, "template"), (331, "template")],
    )


def test_histogram_path_gives_same_scores_and_cleans_up_temp_files(
    spark, input_folder, run, tmp_path, monkeypatch
):
    monkeypatch.setattr("riskframe.training.frontier.SMALL_NODE_ROWS", 0)
    checkpoint_dir = Path(urlparse(get_checkpoint_folder(spark)).path)
    temp_paths_before = set(checkpoint_dir.glob("parsed-csv-*"))
    assert_rows(train(spark, input_folder, str(tmp_path), SETTINGS, LAYOUT), run[0])
    assert set(checkpoint_dir.glob("parsed-csv-*")) == temp_paths_before


def test_restart_reuses_completed_folds_and_retrains_partially_written_fold(
    spark, input_folder, run, tmp_path
):
    interrupted_run = TrainingRun(
        Inputs(spark, input_folder, LAYOUT), str(tmp_path), SETTINGS
    )
    interrupted_run.fit([2])
    # Simulate the partial output left by a crash while writing fold 3.
    spark.range(1).write.parquet(f"{interrupted_run.path}/work/folds/v000002-3/scores")
    assert (
        interrupted_run.finished_folds() == [2]
        and get_latest_version(spark, str(tmp_path)) is None
    )

    scores_df = train(spark, input_folder, str(tmp_path), SETTINGS, LAYOUT)
    assert resolve_current_path(spark, str(tmp_path)) == interrupted_run.path
    assert len(list(Path(interrupted_run.path, "work", "features").glob("v*"))) == 1
    assert_rows(
        scores_df.select("fold", "attempt").dropna().distinct(),
        [(1, 2), (2, 1), (3, 2), (4, 2), (5, 2)],
    )
    assert_rows(scores_df.drop("attempt"), run[0].drop("attempt"))


def test_changed_settings_start_new_run(spark, input_folder, tmp_path):
    inputs = Inputs(spark, input_folder, LAYOUT)
    paths = [
        TrainingRun(inputs, str(tmp_path), settings).path
        for settings in (SETTINGS, SETTINGS, replace(SETTINGS, l1=0))
    ]
    assert paths[0] == paths[1] != paths[2]


def test_changed_input_starts_new_run(spark, tmp_path):
    def get_run_path():
        return TrainingRun(
            Inputs(spark, str(tmp_path), LAYOUT), str(tmp_path / "out"), SETTINGS
        ).path

    write_input_files(tmp_path)
    paths = {get_run_path(), get_run_path()}
    assert len(paths) == 1
    for file in tmp_path.glob("*.csv"):
        file.write_text(file.read_text().replace("31", "13"))
        paths.add(get_run_path())
    assert len(paths) == 5


def test_fold_seed_is_configurable(spark, input_folder, tmp_path):
    labelled_df = TrainingRun(
        Inputs(spark, input_folder, LAYOUT), str(tmp_path), SETTINGS, fold_seed=7
    ).data.labelled
    shuffled_keys = sorted(
        range(300), key=lambda key: hashlib.md5(f"7:{key}".encode()).hexdigest()
    )
    assert_rows(
        labelled_df.select("ID", "fold"),
        [(key, rank // 60 + 1) for rank, key in enumerate(shuffled_keys)],
    )


def test_cli_trains_scores_and_exports(spark, input_folder, tmp_path, capsys):
    cli_args = [
        "--input",
        input_folder,
        "--key",
        "ID",
        "--label",
        "TARGET",
        "--history",
        "payments:LOAN",
        "--infer-types",
    ]
    main(
        [
            "train",
            *cli_args,
            "--output",
            f"{tmp_path}/run",
            "--rounds",
            "2",
            "--folds",
            "2",
            "--min-leaf-rows",
            "10",
        ]
    )
    main(
        [
            "score",
            *cli_args,
            "--model",
            f"{tmp_path}/run",
            "--output",
            f"{tmp_path}/scored",
        ]
    )
    main(["export", "--model", f"{tmp_path}/run", "--output", f"{tmp_path}/export"])
    assert (
        read_csv(spark, f"{tmp_path}/scored")
        .where("TARGET_oof BETWEEN 0 AND 1")
        .count()
        == 30
    )
    assert (
        "model of 2 trees"
        in (tmp_path / "export" / "v000001" / "model.pmml").read_text()
    )
    with pytest.raises(SystemExit):
        main(
            [
                "export",
                "--model",
                f"{tmp_path}/nowhere",
                "--output",
                f"{tmp_path}/export",
            ]
        )
    assert "is incomplete" in capsys.readouterr().err


def test_estimator_fits_saves_and_loads_as_pipeline_stage(
    spark, input_folder, tmp_path
):
    inputs = Inputs(spark, input_folder, LAYOUT)
    classifier = RiskClassifier(
        "ID",
        inputs.histories,
        labelCol="TARGET",
        probabilityCol="risk",
        min_leaf_rows=10,
    )
    fitted = Pipeline(stages=[classifier]).fit(
        inputs.train.where("ID < 200"), {classifier.rounds: 2}
    )
    assert fitted.stages[0].model.forest.n_trees == 2
    assert (
        pairwise_auc(
            *zip(
                *fitted.transform(inputs.train.where("ID >= 200"))
                .select("TARGET", "risk")
                .collect()
            )
        )
        > 0.98
    )

    fitted.save(str(tmp_path / "pipeline"))
    loaded = PipelineModel.load(str(tmp_path / "pipeline"))
    expected = fitted.transform(inputs.test).collect()
    assert_rows(loaded.transform(inputs.test), expected)
    assert_rows(
        loaded.stages[0].with_histories(inputs.histories).transform(inputs.test),
        expected,
    )
    assert loaded.stages[0].model.feature_set.column_types("payments") == {
        "LATE": "bigint"
    }


def test_fitted_stage_scores_and_saves_without_recomputing_profiles(
    spark, input_folder, tmp_path, executed_plans
):
    def count_profile_plans():
        return sum("collect_list(LATE" in plan for plan in executed_plans(in_full=True))

    with Inputs(spark, input_folder, LAYOUT) as inputs:
        fitted = RiskClassifier(
            "ID", inputs.histories, labelCol="TARGET", rounds=1
        ).fit(inputs.train)
        count_after_fit = count_profile_plans()
        assert len(fitted.transform(inputs.test).collect()) == 30
        fitted.save(str(tmp_path / "stage"))
    assert count_profile_plans() == count_after_fit > 0
