"""Brute-force reference implementations of the modelling steps, in pandas and NumPy."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from termcast.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    POPULATIONS,
)

NUMERIC = list(NUMERIC_FEATURES)


def table(data_dir: str, table_name: str = "terms_enrollment") -> pd.DataFrame:
    df = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    return df.astype(
        {
            column: "datetime64[ns]"
            for column in ("term_start_date", "target_date")
            if column in df
        }
    )


def current(data_dir: str) -> pd.DataFrame:
    key_columns = ["school", "term_start_date"]
    return (
        table(data_dir)
        .dropna(subset=key_columns)
        .sort_values("id")
        .drop_duplicates(key_columns, keep="last")
    )


def get_latest_terms(data_dir: str) -> pd.DataFrame:
    return (
        current(data_dir)
        .sort_values("term_start_date")
        .drop_duplicates("school", keep="last")
    )


def examples(data_dir: str) -> pd.DataFrame:
    df = table(data_dir).sort_values(["term_start_date", "id"], na_position="last")
    df["target"] = df.groupby("school")["enrollment_this_term"].shift(-1)
    df["academic_year"] = df.term_start_date.dt.year - (df.term_start_date.dt.month < 7)
    is_valid = np.isfinite(df[[*NUMERIC, "target"]]).all(axis=1) & df.term_label.notna()
    return df[is_valid].set_index("id").sort_index()


def read_requests(data_dir: str) -> pd.DataFrame:
    df = (
        table(data_dir, "scenario_requests")
        .drop_duplicates("request_id")
        .set_index("request_id")
        .sort_index()
    )
    df["total_students_in_school"] = df[list(POPULATIONS)].sum(axis=1, skipna=False)
    return df.assign(recent_trend=df.prev_term_enrollment - df.prev2_term_enrollment)


@dataclass
class Ridge:
    """Ridge regression on the full one-hot encoded design matrix, with weights keyed by (feature, level)."""

    weights: dict[tuple[str, str], float]

    @classmethod
    def fit(cls, df: pd.DataFrame, penalty: float = 1.0, features=FEATURES) -> "Ridge":
        columns = {
            (name, ""): df[name]
            for name in features
            if name not in CATEGORICAL_FEATURES
        }
        for name in set(CATEGORICAL_FEATURES) & set(features):
            columns |= {(name, level): df[name] == level for level in df[name].unique()}
        design = np.column_stack(list(columns.values())).astype(float)
        target = df.target.to_numpy()
        augmented_design = np.vstack(
            [design - design.mean(axis=0), np.sqrt(penalty) * np.eye(len(columns))]
        )
        weights = np.linalg.lstsq(
            augmented_design, np.append(target - target.mean(), np.zeros(len(columns)))
        )[0]
        return cls(
            dict(zip(columns, weights))
            | {("intercept", ""): target.mean() - design.mean(axis=0) @ weights}
        )

    def predict(self, df: pd.DataFrame) -> pd.Series:
        numeric_features = [
            name
            for name, _ in self.weights
            if name not in (*CATEGORICAL_FEATURES, "intercept")
        ]
        prediction = self.weights["intercept", ""] + sum(
            df[name] * self.weights[name, ""] for name in numeric_features
        )
        for name in CATEGORICAL_FEATURES:
            prediction = prediction + np.array(
                [self.weights.get((name, level), 0.0) for level in df[name]]
            )
        return prediction.where(np.isfinite(prediction))


def metrics(actual: pd.Series, prediction: pd.Series) -> dict[str, float]:
    error = prediction - actual
    return {
        "mae": error.abs().mean(),
        "rmse": np.sqrt((error**2).mean()),
        "r2": 1 - (error**2).sum() / ((actual - actual.mean()) ** 2).sum(),
        "mape": 100 * (error.abs() / actual.clip(lower=1)).mean(),
    }


def compute_baseline_metrics(
    train_df: pd.DataFrame, test_df: pd.DataFrame
) -> dict[str, float]:
    """Return metrics for a linear fit on school size alone, the baseline that any model must at least match."""
    slope, intercept = np.polyfit(train_df.total_students_in_school, train_df.target, 1)
    return metrics(test_df.target, intercept + slope * test_df.total_students_in_school)
