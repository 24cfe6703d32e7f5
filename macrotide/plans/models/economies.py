"""Area-year models based on yearly changes in CPI, equities, gold, the currency and the yield."""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    first,
    get,
    least,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from macrotide.functions.numbers import clip, log_return, varies
from macrotide.indicators import CPI, DOLLAR, GOLD, SP500, YIELD
from macrotide.operators.neighbours import find_nearest_earlier
from macrotide.operators.rows import create_small_df
from macrotide.plans.events import with_event_count
from macrotide.plans.models.registry import report_score, save_and_load
from macrotide.plans.series.readings import get_year_end_values
from macrotide.sources.tables import SourceTables
from macrotide.storage.scratch import materialize
from macrotide.storage.warehouse import MART, TableSpec, Warehouse

FEATURE_INDICATORS = (CPI, SP500, GOLD, DOLLAR, YIELD)

# Clip z-scores to this magnitude so that an outlier, such as a misplaced decimal point, cannot dominate a distance.
MAX_Z_SCORE = 3.0

# Clipping limits for the crisis model's yearly changes: log returns, or percentage points for the yield.
MAX_PLAUSIBLE_MOVES = {CPI: 0.3, SP500: 1.0, GOLD: 1.0, DOLLAR: 0.5, YIELD: 6.0}

ECONOMIC_REGIMES = TableSpec(
    MART,
    "economic_regimes",
    ", ".join(
        [
            "regime int",
            "size bigint",
            *(f"{name} double" for name in FEATURE_INDICATORS),
        ]
    ),
)


def yearly_moves(observations: DataFrame) -> DataFrame:
    """Compute each area's change in ``FEATURE_INDICATORS`` since the previous year end, dropping incomplete rows."""
    prev_year_window = (
        Window.partitionBy("area_code").orderBy("year").rangeBetween(-1, -1)
    )
    year_ends = get_year_end_values(observations, FEATURE_INDICATORS).withColumn(
        "before", first(struct(*FEATURE_INDICATORS)).over(prev_year_window)
    )
    changes = {name: log_return(name, f"before.{name}") for name in FEATURE_INDICATORS}
    changes[YIELD] = col(YIELD) - col(f"before.{YIELD}")
    return year_ends.withColumns(changes).drop("before").dropna()


def standardize_features(changes: DataFrame) -> DataFrame:
    """Convert each area-year's changes to a ``vector`` of clipped z-scores. Constant features are set to zero."""
    stats = [
        struct(avg(name), when(varies(name), stddev_pop(name)))
        for name in FEATURE_INDICATORS
    ]
    z_scores = [
        (
            clip((col(name) - mean) / stddev, -MAX_Z_SCORE, MAX_Z_SCORE)
            if stddev
            else lit(0.0)
        )
        for name, (mean, stddev) in zip(FEATURE_INDICATORS, changes.agg(*stats).first())
    ]
    return changes.select("area_code", "year", array(*z_scores).alias("vector"))


def precedents(vectors: DataFrame, k: int = 5) -> DataFrame:
    """Find each area-year's exact ``k`` nearest neighbours among earlier years."""
    matches = find_nearest_earlier(vectors.toDF("key", "time", "vector"), k)
    return matches.toDF(
        "area_code", "year", "match_rank", "match_area_code", "match_year", "distance"
    )


def cluster_regimes(warehouse: Warehouse, vectors: DataFrame, k: int = 4) -> DataFrame:
    """Cluster area-years into ``k`` regimes with k-means, numbered by descending size, and store the centroids."""
    regime_table = warehouse.table(ECONOMIC_REGIMES)
    centroids = _fit_centroids(vectors, k)
    clusters = _compute_cluster_means(vectors, centroids)
    # With few distinct vectors, k-means can leave a cluster empty. Reseed with the vector farthest from any centroid.
    for _ in range(k - len(clusters) if clusters else 0):
        means = [cluster.mean for cluster in clusters]
        farthest = vectors.agg(
            F.max(
                struct(_nearest_centroid(means)["distance"].alias("distance"), "vector")
            )
        ).first()[0]
        if farthest.distance > 1e-9:
            centroids = [*means, farthest.vector]
            clusters = _compute_cluster_means(vectors, centroids)

    regime_rows = [
        (regime_id, cluster.size, *cluster.mean)
        for regime_id, cluster in enumerate(clusters, 1)
    ]
    regime_table.replace(
        create_small_df(warehouse.spark, regime_rows, ECONOMIC_REGIMES.schema)
    )
    regime_ids = {
        cluster.centre: regime_id for regime_id, cluster in enumerate(clusters, 1)
    }
    regime = get(
        lit([regime_ids.get(index, 0) for index in range(len(centroids))]),
        _nearest_centroid(centroids)["centre"],
    )
    assignments = vectors.withColumn("regime", regime).join(
        broadcast(regime_table.read()), "regime"
    )
    return assignments.select(
        "area_code",
        "year",
        "regime",
        _euclidean_distance([col(name) for name in FEATURE_INDICATORS]).alias(
            "distance"
        ),
    )


def predict_crisis_scores(
    warehouse: Warehouse,
    changes: DataFrame,
    events: DataFrame,
    test_start_year: int = 2010,
) -> DataFrame:
    """Fit a logistic regression for event years on data before ``test_start_year``, and score every area-year."""
    feature_cols = [
        clip(name, -limit, limit) for name, limit in MAX_PLAUSIBLE_MOVES.items()
    ]
    features = array_to_vector(array(*feature_cols))
    dataset = with_event_count(changes, events, "year").withColumns(
        {
            "split": when(col("year") < test_start_year, "train").otherwise("test"),
            "label": col("is_event_year").cast("double"),
        }
    )
    # Add one all-zero row per class as a Laplace prior, so the model can be fitted with little or no data.
    prior = create_small_df(warehouse.spark, [(0.0,), (1.0,)], "label double")
    train = (
        dataset.filter("split = 'train'")
        .unionByName(prior, allowMissingColumns=True)
        .fillna(0.0, list(FEATURE_INDICATORS))
    )
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(
        train.withColumn("features", features)
    )
    scored = save_and_load(warehouse, "crisis_signal", model).transform(
        dataset.withColumn("features", features)
    )

    test = scored.filter("split = 'test'")
    test_rows, has_both_classes = test.agg(count("*"), varies("label")).first()
    auc = BinaryClassificationEvaluator().evaluate(test) if has_both_classes else None
    report_score(warehouse, "crisis_signal", "area_under_roc", test_rows, auc, 0.5)
    score = vector_to_array("probability")[1].alias("crisis_score")
    return scored.select("area_code", "year", "is_event_year", "split", score)


def compute_principal_components(changes: DataFrame) -> DataFrame:
    """Run PCA on the feature correlation matrix. The result is empty if a feature is constant or rows are too few.

    A single aggregation computes the 5x5 covariance matrix, so only that is collected and decomposed on the driver.
    """
    num_features = len(FEATURE_INDICATORS)
    covariance_exprs = [
        covar_pop(*pair)
        for pair in itertools.combinations_with_replacement(FEATURE_INDICATORS, 2)
    ]
    validity_check = least(count("*") > num_features, *map(varies, FEATURE_INDICATORS))
    is_valid, *upper_triangle = changes.agg(validity_check, *covariance_exprs).first()
    rows = []
    if is_valid:
        covariance = np.zeros((num_features, num_features))
        covariance[np.triu_indices(num_features)] = upper_triangle
        stddevs = np.sqrt(covariance.diagonal())
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance / np.outer(stddevs, stddevs), UPLO="U"
        )
        for factor_no, (eigenvalue, loadings) in enumerate(
            zip(eigenvalues[::-1], eigenvectors.T[::-1]), 1
        ):
            signed_loadings = loadings * np.sign(loadings[np.abs(loadings).argmax()])
            rows += [
                (factor_no, name, loading, max(eigenvalue, 0) / num_features)
                for name, loading in zip(FEATURE_INDICATORS, signed_loadings)
            ]
    schema = "factor_no int, indicator string, loading double, explained_share double"
    return create_small_df(changes.sparkSession, rows, schema)


def load_yearly_moves(tables: SourceTables) -> DataFrame:
    """Compute ``yearly_moves`` from the source tables."""
    return yearly_moves(tables["series_observations"])


def similar_economic_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar earlier area-years for each area and year."""
    return precedents(
        standardize_features(
            materialize(load_yearly_moves(SourceTables(spark, data_dir)))
        )
    )


def economic_regime_clusters(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Assign each area-year to one of four economic regimes."""
    vectors = standardize_features(
        materialize(load_yearly_moves(SourceTables(spark, data_dir)))
    )
    return cluster_regimes(Warehouse(spark, location), vectors)


def crisis_signal_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Predict each area-year's crisis probability with a model trained on the years before 2010."""
    tables = SourceTables(spark, data_dir)
    return predict_crisis_scores(
        Warehouse(spark, location),
        materialize(load_yearly_moves(tables)),
        tables["economic_events"],
    )


def indicator_common_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of yearly indicator changes across all areas."""
    return compute_principal_components(
        load_yearly_moves(SourceTables(spark, data_dir))
    )


def _fit_centroids(vectors: DataFrame, k: int) -> list[list[float]]:
    if vectors.isEmpty():
        return [[0.0] * len(FEATURE_INDICATORS)]
    features = vectors.select(array_to_vector("vector").alias("features"))
    model = KMeans(k=k, seed=1, maxIter=100, tol=0.003).fit(features)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _compute_cluster_means(
    vectors: DataFrame, centroids: Sequence[Sequence[float]]
) -> list[Row]:
    """Return the centroid index (``centre``), ``size`` and ``mean`` of each non-empty cluster, largest first."""
    mean = array(*(avg(col("vector")[dim]) for dim in range(len(FEATURE_INDICATORS))))
    grouped = vectors.groupBy(_nearest_centroid(centroids)["centre"].alias("centre"))
    clusters = grouped.agg(count("*").alias("size"), mean.alias("mean")).collect()
    return sorted(clusters, key=lambda cluster: (-cluster.size, cluster.mean))


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    candidates = [
        struct(
            _euclidean_distance(centroid).alias("distance"), lit(index).alias("centre")
        )
        for index, centroid in enumerate(centroids)
    ]
    return array_min(array(*candidates))


def _euclidean_distance(point: Sequence[Column | float]) -> Column:
    return sqrt(
        sum((col("vector")[dim] - value) ** 2 for dim, value in enumerate(point))
    )
