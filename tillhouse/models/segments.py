"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

import sys
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.storage import ModelArtifact

RFM_COLUMNS = ("recency_days", "order_count", "revenue")


@dataclass(frozen=True)
class Segmentation(ModelArtifact):
    """Standardization parameters for the log RFM features, and the centroids in that scaled space."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    table = "customer_segments"
    schema = {
        "means": "array<double>",
        "scales": "array<double>",
        "centres": "array<array<double>>",
    }

    @classmethod
    def fit(
        cls, rfm_df: DataFrame, n_segments: int = 5, seed: int = 0
    ) -> "Segmentation":
        """Fit on ``compute_rfm_measures`` output. Segments are numbered by ascending revenue."""
        log_features = _log_scaled_features()
        scales = [
            F.when(F.min(x) < F.max(x), 1 / F.stddev_pop(x)).otherwise(0.0)
            for x in log_features
        ]
        means = [F.coalesce(F.avg(x), F.lit(0.0)) for x in log_features]
        means, scales = rfm_df.agg(F.array(*means), F.array(*scales)).first()
        base_model = cls(means, scales, centres=[[0.0] * len(RFM_COLUMNS)])
        if not any(scales):
            return base_model
        training_df = rfm_df.select(
            array_to_vector(F.array(*base_model.features())).alias("features")
        )
        kmeans_model = KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.005).fit(
            training_df
        )
        centres = [centre.tolist() for centre in kmeans_model.clusterCenters()]
        return replace(
            base_model, centres=sorted(centres, key=lambda centre: centre[::-1])
        )

    def features(self) -> list[Column]:
        feature_params = zip(
            _log_scaled_features(), self.means, self.scales, strict=True
        )
        return [(value - mean) * scale for value, mean, scale in feature_params]

    def assign(self, rfm_df: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of the nearest centroid."""
        features = self.features()
        squared_distances = F.array(
            *[
                sum((x - c) ** 2 for x, c in zip(features, centre))
                for centre in self.centres
            ]
        )
        nearest_index = (
            F.array_position(squared_distances, F.array_min(squared_distances)) - 1
        )
        return rfm_df.withColumn("segment", nearest_index.cast("int"))


def _log_scaled_features() -> list[Column]:
    # Cap the values because a sum of finite amounts can still overflow to infinity.
    return [F.log1p(F.least(name, F.lit(sys.float_info.max))) for name in RFM_COLUMNS]
