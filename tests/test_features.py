import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from riskframe.features.imputation import GroupMeans
from riskframe.features.indexing import StringIndex
from riskframe.features.model_inputs import LoanEncoder, ModelInputs
from riskframe.features.model_table import NUMERIC_FEATURES, ModelTable
from riskframe.features.one_hot import OneHotEncoder
from riskframe.features.preprocessing import Preprocessor, preprocess
from riskframe.lending import OUTLIER_BOUNDS
from riskframe.operators.joins import BROADCAST_SETTING
from riskframe.sources.tables import read_table
from tests.support import NAN, collect_sorted_rows


def test_group_means_round_half_to_even(table):
    train_df = table(
        "k double, x double",
        [(1.0, 0.0), (1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (3.0, None), (None, 5.0)],
    )
    missing_df = table(
        "k double, x double", [(k, NAN) for k in (1.0, 2.0, 3.0, 4.0, NAN)]
    )
    imputed_df = GroupMeans.fit(train_df, ["x"], "k").fill(missing_df)
    assert collect_sorted_rows(imputed_df) == [
        (None, None),
        (1.0, 0.0),
        (2.0, 2.0),
        (3.0, None),
        (4.0, None),
    ]


@pytest.mark.parametrize(
    ("n_rare", "broadcast_bytes"), [(0, "1000000"), (200, "1000000"), (200, "0")]
)
def test_string_index_is_consistent_across_lookup_strategies(
    table, configure, n_rare, broadcast_bytes
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    train_df = table(
        "t string",
        ["b", "", "c", "c", None, None, None, *(f"rare {i}" for i in range(n_rare))],
    )
    index = StringIndex.fit(train_df, ["t"])
    indexed_df = index.transform(
        table("t string", ["c", "", "b", None, "new"])
    ).withColumn("u", index.count_unseen())
    unknown_idx = 3 + n_rare
    assert collect_sorted_rows(indexed_df) == [
        (None, unknown_idx, 0),
        ("", 1, 0),
        ("b", 2, 0),
        ("c", 0, 0),
        ("new", unknown_idx, 1),
    ]


def test_one_hot_drops_first_level(table):
    train_df = table("c string, flat string", [(c, "x") for c in ("b", "a", "c", None)])
    encoder = OneHotEncoder.fit(train_df, train_df.columns)
    new_df = table(
        "c string, flat string", [(c, "x") for c in ("a", "b", "c", None, "new")]
    )
    assert encoder.names == ["c_b", "c_c"]
    encoded = [flags for (flags,) in new_df.select(encoder.indicators()).collect()]
    assert encoded == [[0, 0], [1, 0], [0, 1], [0, 0], [0, 0]]
    with pytest.raises(ValueError, match="most of them in c"):
        OneHotEncoder.fit(new_df, ["c"], max_levels=2)


def test_saved_preprocessor_transforms_without_refitting(spark, table, tmp_path):
    schema = "n int, flat double, none double, t string, flag boolean, y string"
    train_rows = [
        (1, 7.0, None, "a", True, "q"),
        (2, 7.0, NAN, "a", None, "p"),
        (None, 7.0, None, "b", True, "q"),
    ]
    prepared_df, preprocessor = preprocess(table(schema, train_rows), target="y")
    assert preprocessor.feature_names == ["n", "flat", "t"]
    assert collect_sorted_rows(prepared_df.select("features_raw", "label")) == [
        ([1, 7, 0], 0),
        ([1.5, 7, 1], 0),
        ([2, 7, 0], 1),
    ]

    preprocessor.save(spark, str(tmp_path))
    new_df = table("t string, flat double, n string", [("z", 9.0, "5")])
    actual = Preprocessor.load(spark, str(tmp_path)).transform(new_df).first().asDict()
    assert actual == {
        **new_df.first().asDict(),
        "features_raw": [5, 9, 2],
        "features": [4, 0.5, 2],
        "n_unseen": 1,
    }
    with pytest.raises(ValueError, match="lacks the feature columns"):
        preprocessor.transform(new_df.drop("n"))


def minmax_scale_by_train(model_table: ModelTable, split: pd.Series) -> pd.DataFrame:
    raw = (
        model_table.wide()
        .toPandas()
        .set_index("loan_id")
        .drop(columns="label")
        .loc[split.index]
    )
    train = raw[split == "train"]
    return (raw - train.min()) / (train.max() - train.min()).replace(0, 1)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_model_inputs_match_model_table_scaled_on_train_split(spark, request, folder):
    loans_df = read_table(spark, request.getfixturevalue(folder), "loans")
    model_table = ModelTable.build(loans_df)
    actual = ModelInputs.build(loans_df).rows.toPandas().set_index("loan_id")
    usable = model_table.usable_rows().toPandas().set_index("loan_id").loc[actual.index]
    assert len(actual) == model_table.usable_rows().count()
    assert (actual.split_name == "test").sum() == -(-33 * len(actual) // 100)
    in_bounds = (usable[list(OUTLIER_BOUNDS)] <= pd.Series(OUTLIER_BOUNDS)).all(axis=1)
    assert (
        in_bounds[actual.split_name == "train"].all()
        and not in_bounds[actual.split_name == "outlier"].any()
    )
    np.testing.assert_allclose(
        np.stack(actual.features),
        minmax_scale_by_train(model_table, actual.split_name),
        rtol=1e-6,
    )


def test_indicator_constant_in_train_split_is_scaled_to_zero(loans):
    loans_df = loans.withColumn(
        "application_type", expr("if(annual_inc > 250000, 'A', 'B')")
    )
    actual = ModelInputs.build(loans_df).rows.toPandas().set_index("loan_id")
    expected = minmax_scale_by_train(ModelTable.build(loans_df), actual.split_name)
    assert set(expected.application_type_B) == {0, -1}
    np.testing.assert_allclose(np.stack(actual.features), expected, rtol=1e-6)


def test_saved_encoder_reproduces_training_vectors_from_raw_loans(
    spark, loans, tmp_path
):
    inputs = ModelInputs.build(loans)
    inputs.encoder.write(spark, str(tmp_path))
    applications_df = loans.drop("loan_status", "issue_d", "title")
    encoded_df = LoanEncoder.read(spark, str(tmp_path)).transform(applications_df)
    assert encoded_df.columns == [*applications_df.columns, "features"]
    vectors = dict(encoded_df.select("loan_id", "features").collect())
    assert (
        len(vectors) == loans.count()
        and np.isfinite(np.array(list(vectors.values()), float)).all()
    )
    assert all(vectors[row.loan_id] == row.features for row in inputs.rows.collect())
    assert inputs.encoder.feature_sources[: len(NUMERIC_FEATURES)] == list(
        NUMERIC_FEATURES
    )


def test_generates_loan_ids_when_missing(loans):
    with_ids_df = ModelTable.build(loans.drop("loan_id")).rows
    assert (
        with_ids_df.select("loan_id").distinct().count()
        == ModelTable.build(loans).rows.count()
    )
    with pytest.raises(ValueError, match="lacks the loan fields"):
        ModelTable.build(loans.drop("dti"))
