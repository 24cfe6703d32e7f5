"""Company models: outcome prediction and sector classification from category tags."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    datediff,
    dayofmonth,
    get,
    lit,
    log,
    log10,
    size,
    when,
    year,
    zeroifnull,
)

from macrotide.functions.numbers import clip, positive_or_null
from macrotide.functions.text import parse_date, split_tags
from macrotide.operators.bayes import classify_tags, fit_tag_model
from macrotide.operators.rows import create_small_df, with_computed
from macrotide.plans.events import with_event_count
from macrotide.plans.funding.companies import HOME_COUNTRY, OUTCOMES, with_lookup_sector
from macrotide.plans.models.registry import (
    new_version_path,
    report_score,
    save_and_load,
)
from macrotide.sources.tables import SourceTables
from macrotide.storage.scratch import materialize
from macrotide.storage.warehouse import Warehouse

# Probability floor, so that no outcome is assigned zero probability.
MIN_PROBABILITY = 1e-6

# L2 regularisation strength, as an equivalent number of rows. Its effect decreases as the training set grows.
PRIOR_STRENGTH = 20.0


def predict_outcomes(
    warehouse: Warehouse,
    companies: DataFrame,
    market_gics: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Fit a multinomial logistic regression on status and predict outcome probabilities.

    Only companies with a valid first funding date are scored.
    """
    numeric_features = _outcome_numeric_features()
    dataset = materialize(
        _build_outcome_dataset(companies, market_gics, events, numeric_features)
    )
    # Add one all-zero row per outcome as a Laplace prior, so the model can be fitted with little or no data.
    prior = create_small_df(
        warehouse.spark, [(index,) for index in range(len(OUTCOMES))], "label int"
    )
    train = (
        dataset.filter("split = 'train'")
        .unionByName(prior, allowMissingColumns=True)
        .fillna(0.0, list(numeric_features))
    )
    class_counts = [
        count for _, count in sorted(train.groupBy("label").count().collect())
    ]

    featurizer = PipelineModel(
        [
            FeatureHasher(
                inputCols=["lookup_sector"], outputCol="sector", numFeatures=256
            ),
            VectorAssembler(
                inputCols=[*numeric_features, "sector"], outputCol="features"
            ),
        ]
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=PRIOR_STRENGTH / sum(class_counts),
        maxIter=50,
        tol=1e-4,
    )
    model = save_and_load(
        warehouse, "company_outcome", estimator.fit(featurizer.transform(train))
    )
    scored = model.transform(featurizer.transform(dataset)).withColumn(
        "chances", vector_to_array("probability")
    )

    def get_probability(index: Column | int) -> Column:
        return MIN_PROBABILITY + (1 - len(OUTCOMES) * MIN_PROBABILITY) * get(
            "chances", index
        )

    baseline_probability = get(
        lit([count / sum(class_counts) for count in class_counts]), "label"
    )
    metrics = (
        F.count("*"),
        avg(-log(get_probability(col("label")))),
        avg(-log(baseline_probability)),
    )
    report_score(
        warehouse,
        "company_outcome",
        "log_loss",
        *scored.filter("split = 'test'").agg(*metrics).first(),
    )
    probability_cols = [
        get_probability(index).alias(f"p_{outcome}")
        for index, outcome in enumerate(OUTCOMES)
    ]
    return scored.select(
        "permalink", "first_funding_at", "status", "split", *probability_cols
    )


def predict_sectors(
    warehouse: Warehouse, companies: DataFrame, market_gics: DataFrame
) -> DataFrame:
    """Train naive Bayes on category tags, labelled by ``lookup_sector``, and predict every tagged company's sector."""
    tagged = with_computed(companies, tags=split_tags("category_list")).filter(
        size("tags") > 0
    )
    base_cols = ["permalink", "category_list", "lookup_sector", "split"]
    split = _train_test_split(col("lookup_sector").isNotNull())
    dataset = materialize(
        with_lookup_sector(tagged, market_gics)
        .withColumn("split", split)
        .select(*base_cols, "tags")
    )
    train = dataset.filter("split = 'train'")
    if train.isEmpty():
        null_col = lit(None)
        return dataset.select(
            *base_cols,
            null_col.cast("string").alias("predicted_sector"),
            null_col.cast("double").alias("confidence"),
        )

    model_path = new_version_path(warehouse, "company_sector")
    sectors = fit_tag_model(
        train.select(col("lookup_sector").alias("label"), "tags"), model_path
    )
    scored = classify_tags(dataset, model_path).select(
        *base_cols, col("label").alias("predicted_sector"), "confidence"
    )
    predictions = col("predicted_sector"), lit(sectors[0])
    accuracies = [
        avg((col("lookup_sector") == prediction).cast("double"))
        for prediction in predictions
    ]
    test = scored.filter("split = 'test'")
    report_score(
        warehouse,
        "company_sector",
        "accuracy",
        *test.agg(F.count("*"), *accuracies).first(),
    )
    return scored


def company_outcome_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Predict the probability that each company is operating, acquired or closed."""
    tables = SourceTables(spark, data_dir)
    inputs = tables["companies"], tables["market_gics"], tables["economic_events"]
    return predict_outcomes(Warehouse(spark, location), *inputs)


def company_sector_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Predict a sector for every tagged company, including those with no match in the market lookup."""
    tables = SourceTables(spark, data_dir)
    return predict_sectors(
        Warehouse(spark, location), tables["companies"], tables["market_gics"]
    )


def _train_test_split(has_label: Column) -> Column:
    """Assign labelled companies to the test set if their first funding day of month is a multiple of five.

    Splitting by date keeps duplicate records from leaking between the training and test sets.
    """
    is_test = dayofmonth(parse_date("first_funding_at")) % 5 == 0
    return (
        when(has_label, when(is_test, "test").otherwise("train"))
        .otherwise("unlabelled")
        .alias("split")
    )


def _build_outcome_dataset(
    companies: DataFrame,
    market_gics: DataFrame,
    events: DataFrame,
    numeric_features: dict[str, Column],
) -> DataFrame:
    """Return the split, label, sector and ``numeric_features`` of companies with a valid first funding date."""
    valid = with_computed(companies, funded_on=parse_date("first_funding_at")).filter(
        col("funded_on").isNotNull()
    )
    return with_event_count(
        with_lookup_sector(valid, market_gics), events, year("funded_on")
    ).select(
        "permalink",
        "first_funding_at",
        "status",
        _train_test_split(col("status").isin(*OUTCOMES)),
        (array_position(lit(list(OUTCOMES)), col("status")) - 1)
        .cast("int")
        .alias("label"),
        "lookup_sector",
        *(
            zeroifnull(feature.cast("double")).alias(name)
            for name, feature in numeric_features.items()
        ),
    )


def _outcome_numeric_features() -> dict[str, Column]:
    """Return numeric features, centred on a typical company to allow zero imputation and clipped to limit outliers."""
    funding = positive_or_null("funding_total_usd")
    years_funded = datediff(parse_date("last_funding_at"), "funded_on") / 365
    return {
        "log_funding": clip(log10(funding) - 6, -3, 4),
        "funding_unknown": funding.isNull(),
        "log_rounds": clip(log(positive_or_null("funding_rounds")), 0, 3),
        "decade": clip((year("funded_on") - 2010) / 10, -3, 2),
        "years_funded": clip(years_funded, 0, 8),
        "in_crisis": col("is_event_year"),
        "at_home": col("country_code") == HOME_COUNTRY,
    }
