import pytest

from cabcast.model.encoder import Encoder, Features, CategoryLevels, NumericScaling
from cabcast.operators import lookup
from cabcast.plans import encoding
from cabcast.trips.features import FEATURES
from tests.comparing import table, values

SIMPLE_FEATURES = Features(numeric=("x",), ids=("zone",), label="y")


def rows(spark, x_values=(), zones=()):
    records = [(x, 1, 0) for x in x_values] + [(5.0, zone, 1) for zone in zones]
    return table(spark, "x double, zone bigint, y int", records)


@pytest.fixture(params=["inlined", "broadcast", "shuffled"], autouse=True)
def way_of_looking_up(request, monkeypatch):
    if request.param != "inlined":
        monkeypatch.setattr(lookup, "INLINE_IDS", 0)
    if request.param == "shuffled":
        monkeypatch.setattr(lookup, "SMALL_TABLE_ROWS", 0)
        monkeypatch.setattr(lookup, "BROADCAST_ROWS", 0)


def test_numeric_features_are_median_imputed_before_scaling(spark):
    encoder = Encoder.fit(rows(spark, [1, 2, 3, 10, None]), SIMPLE_FEATURES)
    assert encoder.scales["x"] == pytest.approx(NumericScaling(2.5, 3.7, 3.2186954))
    assert values(
        encoder.encode(rows(spark, [None, 3.7])).orderBy("x"), "z_x"
    ) == pytest.approx([-0.3728219, 0])


def test_mode_ties_are_broken_lexicographically(spark):
    encoder = Encoder.fit(
        rows(spark, zones=[2, 2, 10, 10, 9, None, None, None]),
        SIMPLE_FEATURES,
        min_level_rows=5,
    )
    assert encoder.levels["zone"] == CategoryLevels(10, ("10", "infrequent"))
    assert encoder.scales["x"] == NumericScaling(5, 5, 1)


def test_rare_unseen_and_missing_ids_are_encoded_differently(spark):
    encoder = Encoder.fit(
        rows(spark, zones=[10] * 60 + [2] * 50 + [3] * 49 + [4]), SIMPLE_FEATURES
    )
    assert encoder.input_names == ["x", "zone_10", "zone_2", "zone_infrequent"]
    vectors_df = encoder.assemble(
        encoder.encode(rows(spark, zones=[2, 3, 4, 5, -1, 2**32 + 2, None]))
    )
    assert {
        zone: list(vector)[1:]
        for zone, vector in values(vectors_df, "zone", "features")
    } == {
        None: [1, 0, 0],
        2: [0, 1, 0],
        **dict.fromkeys([3, 4], [0, 0, 1]),
        **dict.fromkeys([5, -1, 2**32 + 2], [0, 0, 0]),
    }


def test_all_null_features_contribute_nothing(spark):
    all_null_df = table(spark, "x double, zone bigint, y int", [(None, None, 0)])
    encoder = Encoder.fit(all_null_df, SIMPLE_FEATURES)
    assert (encoder.scales["x"], encoder.levels["zone"]) == (
        NumericScaling(),
        CategoryLevels(),
    )
    assert list(
        encoder.assemble(encoder.encode(rows(spark, [3]))).first().features
    ) == [0]


def test_class_weights_balance_classes(spark):
    train_df = rows(spark, [1] * 8, [1] * 2)
    assert (
        sorted(values(train_df, Encoder.fit(train_df, SIMPLE_FEATURES).class_weight()))
        == [0.625] * 8 + [2.5] * 2
    )


def test_stored_vectors_match_encoded_columns(spark, awkward_dir, tmp_path):
    encoding.training_matrix(spark, awkward_dir, str(tmp_path))
    for row in spark.read.parquet(f"{tmp_path}/training_matrix").collect():
        one_hot_positions = {row[f"{name}_position"] for name in FEATURES.ids}
        scaled_values = [row[f"z_{name}"] for name in FEATURES.numeric]
        assert list(row.features) == scaled_values + [
            position in one_hot_positions for position in range(6, row.width)
        ]
