"""Entry points that run the models on a data directory and save artifacts to a scratch lake."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import Dataset
from tillhouse.entities import CUSTOMERS, SALES, STORES
from tillhouse.lake import Lake
from tillhouse.models.baskets import find_frequent_itemsets
from tillhouse.models.forecast import fit_store_models, forecast_revenue
from tillhouse.models.recommendations import recommend
from tillhouse.models.repeat_purchase import predict_repeat_purchases
from tillhouse.models.segments import Segmentation
from tillhouse.reports.customers import compute_rfm_measures
from tillhouse.reports.measures import Period
from tillhouse.reports.queries import AS_OF, REPORTING_PERIOD
from tillhouse.sources.scratch import materialize

# Orders on or after this date are held out for model evaluation.
HOLDOUT_START = date(2025, 7, 1)
FORECAST_PERIOD = Period(AS_OF, AS_OF + timedelta(weeks=4))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of two to four products found in at least five checkouts, with their lift."""
    return find_frequent_itemsets(Dataset(spark, data_dir).silver(SALES))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    rfm_df = materialize(
        compute_rfm_measures(Dataset(spark, data_dir).silver(SALES), AS_OF)
    )
    segmentation = Segmentation.fit(rfm_df)
    segmentation.save(Lake.scratch(spark))
    return segmentation.assign(rfm_df)


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's 180-day repeat purchase probability and the held-out outcome."""
    sales = Dataset(spark, data_dir).silver(SALES)
    return predict_repeat_purchases(Lake.scratch(spark), sales, HOLDOUT_START)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product recommendations for each customer."""
    return recommend(
        Lake.scratch(spark), Dataset(spark, data_dir).silver(SALES), HOLDOUT_START
    )


def store_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's daily revenue for the four weeks after the reporting period."""
    dataset = Dataset(spark, data_dir)
    coefficients = fit_store_models(
        dataset.silver(SALES), dataset.silver(STORES), REPORTING_PERIOD
    )
    saved_coefficients = (
        Lake.scratch(spark).snapshot("models", "store_forecast").overwrite(coefficients)
    )
    return forecast_revenue(saved_coefficients, FORECAST_PERIOD)
