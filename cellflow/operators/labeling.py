"""Learning the review label of requests from reviewed traffic (Spark ML, fully distributed).

Each request becomes a bag of tokens describing its path, domain, client, cookie and login
presence, referrer host, query parameters and their values, size and injection-like
characters. Tokens are hashed into a sparse vector and a regularised logistic regression
predicts whether a request would be flagged (``n``) or known good (``w``). The regularisation
strength is picked by a train/validation split *inside* the training rows, so held-out labels
never influence the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INJECTION_PATTERN = r"(?i)(%27|%22|%3c|--|%3d|script|union|select)"


def request_tokens(url: str = "url") -> Column:
    """A space-separated token string describing one request."""
    qs = F.regexp_extract(url, r"\?(.*)$", 1)
    parts = F.split(qs, "&")

    def tag(name: str, value: Column) -> Column:
        return F.concat(F.lit(name + "="), value)

    return F.concat_ws(
        " ",
        tag("path", F.regexp_extract(url, r"^([^?]*)", 1)),
        tag("dom", F.lower("domain")),
        tag("ip", F.col("ip")),
        tag("ck", F.coalesce(F.col("cookie"), F.lit("NULL"))),
        tag("hasck", F.col("cookie").isNotNull().cast("string")),
        tag("haslogin", F.col("login_id").isNotNull().cast("string")),
        tag("ref", F.coalesce(F.regexp_extract("referer", r"^(https?://[^/]*)", 1), F.lit("NULL"))),
        F.array_join(F.transform(parts, lambda p: tag("p", F.substring_index(p, "=", 1))), " "),
        F.array_join(F.transform(parts, lambda p: tag("pv", p)), " "),
        tag("len", F.floor(F.log2(F.length(url) + 1)).cast("string")),
        tag("pct", F.col(url).contains("%").cast("string")),
        tag("inj", F.col(url).rlike(INJECTION_PATTERN).cast("string")),
        tag("longv", F.col(url).rlike("=[^&]{64,}").cast("string")),
        tag("nq", F.size(parts).cast("string")),
        tag("ckl", F.concat(F.col("cookie").isNull().cast("string"), F.col("login_id").isNull().cast("string"),
                            F.col(url).contains("?").cast("string"))),
    )


#: Labelled requests that the model is fitted on, at most.
LABELLED_ROWS = 50_000


def featurize(requests: DataFrame) -> DataFrame:
    return requests.withColumn("_text", request_tokens())


def train_label_model(train: DataFrame, label: str = "label", positive: str = "n", seed: int = 7,
                      max_rows: int = LABELLED_ROWS):
    """Fit the token-hashing logistic regression on labelled rows; returns the fitted model.

    At most ``max_rows`` rows are used, chosen by a hash of their ids."""
    data = featurize(train.orderBy(F.xxhash64("event_id")).limit(max_rows)).withColumn("_y", (F.col(label) == positive).cast("double"))
    tok = RegexTokenizer(inputCol="_text", outputCol="_toks", pattern=" ", toLowercase=False)
    tf = HashingTF(inputCol="_toks", outputCol="_features", numFeatures=1 << 16, binary=True)
    lr = LogisticRegression(labelCol="_y", featuresCol="_features", predictionCol="_pred",
                            probabilityCol="_prob", rawPredictionCol="_raw", maxIter=60, tol=1e-5,
                            standardization=False)
    # Tokens are 0/1 indicators; standardising them would scale rare tokens (one-off parameter
    # values) up and let the model fit their noise, so the penalty applies to raw weights.
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.001, 0.003, 0.01]).build()
    tvs = TrainValidationSplit(
        estimator=Pipeline(stages=[tok, tf, lr]), estimatorParamMaps=grid,
        evaluator=MulticlassClassificationEvaluator(labelCol="_y", predictionCol="_pred", metricName="accuracy"),
        trainRatio=0.75, seed=seed, parallelism=3)
    # The candidate fits share one featurised copy of the training rows.
    data = data.persist()
    try:
        return tvs.fit(data).bestModel
    finally:
        data.unpersist()


def predict_labels(model, requests: DataFrame, key: str = "event_id", positive: str = "n",
                   negative: str = "w") -> DataFrame:
    """``(key, predicted)`` for every request."""
    scored = model.transform(featurize(requests))
    return scored.select(key, F.when(F.col("_pred") == 1.0, positive).otherwise(negative).alias("predicted"))


def accuracy(predicted: DataFrame, truth: DataFrame, key: str = "event_id", label: str = "label") -> float:
    """Share of predictions equal to the true label (evaluation only)."""
    j = predicted.join(truth.select(key, label), key)
    return float(j.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0] or 0.0)
