"""Reference implementations in pandas and dense NumPy, used to verify the Spark jobs."""

import numpy as np
import pandas as pd

REQUIRED_COLUMNS = ["user_id", "item_id", "rating"]


def read(data_dir: str, name: str) -> pd.DataFrame:
    """Read a Parquet table with nullable dtypes, so 64-bit IDs stay exact in columns with nulls."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet", dtype_backend="numpy_nullable")


def read_complete_ratings(data_dir: str, name: str = "ratings") -> pd.DataFrame:
    """Read ratings, dropping rows with a null user, item or rating."""
    df = read(data_dir, name).dropna(subset=REQUIRED_COLUMNS)
    return df.astype({"user_id": "int64", "item_id": "int64", "rating": "float64"})


def fit_bias(train: pd.DataFrame) -> tuple[float, pd.Series, pd.Series]:
    """Return the global mean ``mu``, item biases ``b_i`` and user biases ``b_u``."""
    mu = train.rating.mean()
    b_i = (train.rating - mu).groupby(train.item_id).mean()
    b_u = (train.rating - mu - train.item_id.map(b_i)).groupby(train.user_id).mean()
    return mu, b_i, b_u


def predict_bias(train: pd.DataFrame, test: pd.DataFrame) -> pd.Series:
    """Predict ``mu + b_i + b_u`` for each row of ``test``, or NaN for unseen IDs."""
    mu, b_i, b_u = fit_bias(train)
    return mu + test.item_id.map(b_i) + test.user_id.map(b_u)


def residuals(train: pd.DataFrame) -> pd.Series:
    """Return the bias model's residual for each training rating."""
    return train.rating - predict_bias(train, train)


def fit_ridge_factors(
    df: pd.DataFrame, key: str, fixed_factors: pd.DataFrame, reg_param: float
):
    """Fit a ridge regression of ``residual`` on the row-aligned ``fixed_factors`` per ``key``."""
    factors = {}
    matrix = fixed_factors.to_numpy()
    targets = df.residual.to_numpy()
    for entity_id, idx in df.groupby(key).indices.items():
        gram = matrix[idx].T @ matrix[idx] + reg_param * len(idx) * np.eye(
            matrix.shape[1]
        )
        factors[entity_id] = np.linalg.solve(gram, matrix[idx].T @ targets[idx])
    return pd.DataFrame.from_dict(factors, "index").sort_index()


def predict_genre_scores(
    train: pd.DataFrame, movies: pd.DataFrame, lam: float = 1
) -> pd.DataFrame:
    """Return the genre model's predictions as a user-by-item matrix."""
    mu, b_i, b_u = fit_bias(train)
    flags = (
        movies.set_index("item_id")
        .genres.fillna("")
        .astype(object)
        .str.get_dummies("|")
    )
    flags = flags.drop(columns="(no genres listed)", errors="ignore")
    flags = flags.reindex(b_i.index, fill_value=0)
    train_flags = flags.loc[train.item_id].set_axis(train.index)
    residual_sums = (
        train_flags.mul(residuals(train), axis=0).groupby(train.user_id).sum()
    )
    effects = (residual_sums / (train_flags.groupby(train.user_id).sum() + lam)).fillna(
        0
    )
    b_g = effects @ flags.div(flags.sum(axis=1).clip(lower=1), axis=0).T
    return b_g.add(b_u, axis=0).add(b_i, axis=1) + mu


def assert_top_k_unrated(
    actual: pd.DataFrame, scores: pd.DataFrame, train: pd.DataFrame, k=10
):
    """Assert that ``actual`` holds each user's top ``k`` unrated items.

    Items are ranked by ``scores``, a user-by-item matrix.
    """
    rated_by_user = train.groupby("user_id").item_id.agg(set)
    recs_by_user = dict(list(actual.sort_values("rank").groupby("user_id")))
    assert set(recs_by_user) <= set(rated_by_user.index)
    for user_id, rated_items in rated_by_user.items():
        candidates = scores.loc[user_id].drop(list(rated_items))
        user_recs = recs_by_user.get(user_id, actual[:0])
        assert user_recs.item_id.is_unique
        assert list(user_recs["rank"]) == list(range(1, min(k, len(candidates)) + 1))
        np.testing.assert_allclose(
            user_recs.score, candidates.loc[user_recs.item_id], atol=1e-9
        )
        np.testing.assert_allclose(user_recs.score, candidates.nlargest(k), atol=1e-9)


def find_connected_components(edges: list[tuple]) -> list[set]:
    """Return the connected components of an edge list as sets of nodes."""
    components = {}
    for a, b in edges:
        small, large = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )
        if small is not large:
            large |= small
            components.update(dict.fromkeys(small, large))
    return list(
        {id(component): component for component in components.values()}.values()
    )
