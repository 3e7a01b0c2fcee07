"""Input schema of the ad-impression job and the settings of its reference model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The labeled input: column name and type, in file order.
LABELED_COLUMNS: list[tuple[str, str]] = [
    ("id", "string"),
    ("click", "int"),
    ("hour", "int"),
    ("C1", "int"),
    ("banner_pos", "int"),
    ("site_id", "string"),
    ("site_domain", "string"),
    ("site_category", "string"),
    ("app_id", "string"),
    ("app_domain", "string"),
    ("app_category", "string"),
    ("device_id", "string"),
    ("device_ip", "string"),
    ("device_model", "string"),
    ("device_type", "int"),
    ("device_conn_type", "int"),
    ("C14", "int"),
    ("C15", "int"),
    ("C16", "int"),
    ("C17", "int"),
    ("C18", "int"),
    ("C19", "int"),
    ("C20", "int"),
    ("C21", "int"),
]

# The 18 model features in the order of their blocks in the feature vector.
FEATURES: list[str] = [
    "banner_pos", "site_id", "site_domain", "site_category", "app_domain",
    "app_category", "device_model", "device_type", "device_conn_type", "C1",
    "C14", "C15", "C16", "C17", "C18", "C19", "C20", "C21",
]

ID = "id"
LABEL = "click"

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


def labeled_schema() -> T.StructType:
    return struct_of(LABELED_COLUMNS)


def unlabeled_columns() -> list[tuple[str, str]]:
    return [(n, t) for n, t in LABELED_COLUMNS if n != LABEL]


def unlabeled_schema() -> T.StructType:
    return struct_of(unlabeled_columns())


def column_types() -> dict[str, str]:
    return dict(LABELED_COLUMNS)


@dataclass(frozen=True)
class Roles:
    """Column roles of the labeled input, read from a roles table.

    ``columns`` is the full input in position order, ``features`` the model
    features in block order and ``types`` maps a column to 'string' or 'int'.
    """

    columns: list[tuple[str, str]]
    features: list[str]
    key: str
    label: str
    unused: list[str]
    blocks: dict[str, int | None] | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(self.columns)

    def table_features(self) -> list[str]:
        """The features as columns of a table: in the model's order, whatever block they have in the vector; others last."""
        return sorted(self.features, key=lambda f: FEATURES.index(f) if f in FEATURES else len(FEATURES))

    def int_features(self) -> list[str]:
        return [f for f in self.features if self.types[f] == "int"]

    def string_features(self) -> list[str]:
        return [f for f in self.features if self.types[f] == "string"]

    def unlabeled(self) -> list[tuple[str, str]]:
        return [(n, t) for n, t in self.columns if n != self.label]


def default_roles() -> Roles:
    return Roles(
        columns=list(LABELED_COLUMNS),
        features=list(FEATURES),
        key=ID,
        label=LABEL,
        unused=[n for n, _ in LABELED_COLUMNS if n not in FEATURES and n not in (ID, LABEL)],
    )


def roles_from_table(roles: DataFrame) -> Roles:
    """Read the roles table (24 fixed rows, so collecting it is bounded)."""
    rows = roles.select("position", "column_name", "data_type", "role", "block").collect()
    rows = sorted(rows, key=lambda r: r["position"])
    columns = [(r["column_name"], r["data_type"]) for r in rows]
    # Block order; a feature without a block goes after those with one, by position.
    feats = sorted((r for r in rows if r["role"] == "feature"),
                   key=lambda r: (r["block"] is None, r["block"] or 0, r["position"]))
    key = [r["column_name"] for r in rows if r["role"] == "key"]
    label = [r["column_name"] for r in rows if r["role"] == "label"]
    return Roles(
        columns=columns,
        features=[r["column_name"] for r in feats],
        key=key[0] if key else ID,
        label=label[0] if label else LABEL,
        unused=[r["column_name"] for r in rows if r["role"] == "unused"],
        blocks={r["column_name"]: r["block"] for r in feats},
    )


@dataclass(frozen=True)
class ModelSettings:
    """Settings of one logistic-regression grid point."""

    threshold: float = 0.22
    elastic_net: float = 0.0
    reg_param: float = 0.001
    max_iter: int = 100
    tol: float = 1e-6
    point_id: int = 1

    def as_params(self) -> dict:
        return dict(threshold=self.threshold, elasticNetParam=self.elastic_net,
                    regParam=self.reg_param, maxIter=self.max_iter, tol=self.tol)


# The reference model: L2 penalty 0.001, 100 iterations, cut-off 0.22.
REFERENCE_SETTINGS = ModelSettings()


def grid_points(search_grid: DataFrame, grid: str | None = None) -> list[ModelSettings]:
    """Grid points of a settings table (a handful of rows, collected on purpose)."""
    df = search_grid if grid is None else search_grid.where(search_grid.grid == grid)
    rows = df.orderBy("point_id").collect()
    return [ModelSettings(threshold=float(r["threshold"]), elastic_net=float(r["elastic_net"]),
                          reg_param=float(r["reg_param"]), max_iter=int(r["max_iter"]),
                          point_id=int(r["point_id"]))
            for r in rows]


def grid_names(search_grid: DataFrame) -> dict[int, str]:
    return {int(r["point_id"]): r["grid"] for r in search_grid.select("point_id", "grid").collect()}
