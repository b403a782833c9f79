"""Learning tasks: held-out accuracy, least-squares forecasts and clustering."""

import random

import numpy as np
from pyspark.sql import functions as F

from tradestat.plans import models
from tradestat.schema import TRADE_SCHEMA


def trade(country, year, commodity, category, price, flow="Export", code="000001"):
    return (country, year, code, commodity, flow, price, None, "u", 1, category)


def test_classifier_learns_words(spark):
    rng = random.Random(1)
    # Invented descriptions whose words give away their category.
    vocab = {"01_animals": ["horse", "cattle", "sheep"], "10_cereals": ["wheat", "maize", "barley"],
             "72_iron": ["pipe", "steel", "rod"]}
    rows = []
    for category, words in vocab.items():
        for i in range(120):
            text = f"{rng.choice(words)} {rng.choice(['fresh', 'dried', 'raw'])} {category[:2]}x{i}"
            rows.append(trade("A", 2016, text, category, 1.0))
    rows.append(trade("A", 2016, "steel pipe unknown", None, 1.0))
    result = models.commodity_category_classifier(spark.createDataFrame(rows, TRADE_SCHEMA))
    test = result.where(F.col("split") == "test")
    accuracy = test.select(F.avg((F.col("category") == F.col("predicted_category")).cast("double"))).first()[0]
    assert test.count() > 20 and accuracy > 0.9
    unknown = result.where(F.col("split") == "unlabelled").first()
    assert unknown["predicted_category"] == "72_iron"


def test_forecast_is_least_squares(spark):
    rows = [trade("A", y, "x", "c", float(v)) for y, v in [(2010, 10), (2011, 14), (2013, 21)]]
    rows += [trade("A", 2013, "x", "all_commodities", 1e9), trade("A", 2012, "x", "c", 5.0, flow="Import")]
    rows += [trade("B", 2015, "x", "c", 7.0), trade("C", 2014, "x", "c", 50.0), trade("C", 2015, "x", "c", 1.0)]
    got = {r["country"]: r for r in models.export_value_forecast(spark.createDataFrame(rows, TRADE_SCHEMA)).collect()}
    slope, intercept = np.polyfit([2010, 2011, 2013], [10, 14, 21], 1)
    assert abs(got["A"]["forecast_value"] - (intercept + slope * 2014)) < 1e-6
    assert got["A"]["forecast_year"] == 2014 and got["A"]["n_years"] == 3
    assert got["B"]["forecast_value"] == 7.0
    assert got["C"]["forecast_value"] == 0.0


def test_clusters_separate_profiles(spark):
    rows = []
    for i in range(6):
        rows.append(trade(f"food{i}", 2016, "x", "01_animals", 100.0 + i))
        rows.append(trade(f"food{i}", 2016, "x", "72_iron", 1.0))
        rows.append(trade(f"metal{i}", 2016, "x", "72_iron", 100.0 + i))
    got = models.country_export_profile_clusters(spark.createDataFrame(rows, TRADE_SCHEMA), k=2).collect()
    clusters = {r["country"]: r["cluster"] for r in got}
    assert len({clusters[f"food{i}"] for i in range(6)}) == 1
    assert len({clusters[f"metal{i}"] for i in range(6)}) == 1
    assert clusters["food0"] != clusters["metal0"]
