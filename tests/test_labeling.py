import os

from pyspark.sql import functions as F

from cellflow.operators import labeling, requests

from .conftest import data_root


def test_classifier_reaches_ninety_percent_on_held_out_rows(spark):
    log = spark.read.parquet(os.path.join(data_root(), "sf0.01", "access_log.parquet"))
    reviewed = requests.dedupe_requests(log.where(F.col("label").isNotNull()))
    held = F.col("event_id") % 5 == 0
    model = labeling.train_label_model(reviewed.where(~held))
    test = reviewed.where(held)
    # predictions are made from rows whose label column has been removed
    predicted = labeling.predict_labels(model, test.drop("label"))
    assert predicted.count() == test.count()
    assert labeling.accuracy(predicted, test) >= 0.9
