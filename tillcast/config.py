"""Job settings, with defaults, validation and loading from TOML."""

import calendar
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, is_dataclass
from datetime import date, timedelta
from statistics import NormalDist
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from tillcast.errors import SettingsError
from tillcast.schema import DIMENSION_COLUMNS, MEASURE_COLUMNS

INTERVAL_LEVELS = (80, 85, 90, 95)


def band_deviations(level: int) -> float:
    """Return the z-score for a two-sided ``level`` percent interval, assuming normal errors."""
    return round(NormalDist().inv_cdf(0.5 + level / 200), 6)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise SettingsError(message)


@dataclass(frozen=True)
class Paths:
    """Input and output paths for the staged workflow."""

    output: str | None = None
    sales: str | None = None
    exports: str | None = None
    main_export: str = "sales_main.csv"
    holidays: str | None = None
    questions: str | None = None


@dataclass(frozen=True)
class Periods:
    """The study period and its time-based train/validation/test split. All bounds are inclusive."""

    first_date: date = date(2022, 1, 1)
    train_end: date = date(2023, 6, 30)
    last_date: date = date(2024, 12, 31)
    validation_months: int = 3

    def __post_init__(self) -> None:
        _require(self.validation_months >= 1, "validation_months must be at least 1")
        _require(
            self.first_date < self.validation_start and self.train_end < self.last_date,
            "periods must run in order: first_date, validation months, train_end, last_date",
        )

    @property
    def validation_start(self) -> date:
        """First day of the validation period, which covers the last months of training."""
        month_index = (
            self.train_end.year * 12 + self.train_end.month - 1 - self.validation_months
        )
        year = month_index // 12
        month = month_index % 12 + 1
        day = min(self.train_end.day, calendar.monthrange(year, month)[1])
        return date(year, month, day) + timedelta(days=1)

    @property
    def test_start(self) -> date:
        return self.train_end + timedelta(days=1)

    @property
    def study(self) -> tuple[date, date]:
        return self.first_date, self.last_date

    @property
    def train(self) -> tuple[date, date]:
        return self.first_date, self.train_end

    @property
    def validation(self) -> tuple[date, date]:
        return self.validation_start, self.train_end

    @property
    def test(self) -> tuple[date, date]:
        return self.test_start, self.last_date


@dataclass(frozen=True)
class Cleaning:
    """Outlier detection settings. The bounds are ``outlier_factor`` IQRs beyond the quartiles.

    A flag set on fewer than a quarter of the rows has an IQR of zero, so every promoted sale
    counts as an outlier unless ``promotion_flag`` is listed in ``exempt``.
    """

    outlier_factor: float = 3.0
    exempt: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        _require(self.outlier_factor > 0, "outlier_factor must be positive")
        _require(
            set(self.exempt) <= set(MEASURE_COLUMNS),
            f"exempt columns must be among {MEASURE_COLUMNS}",
        )

    @property
    def fenced(self) -> tuple[str, ...]:
        return tuple(name for name in MEASURE_COLUMNS if name not in self.exempt)


@dataclass(frozen=True)
class Features:
    """Feature settings. Lags and rolling windows count rows per product and region, not days."""

    lags: tuple[int, ...] = (1, 7, 14, 30)
    rolling_windows: tuple[int, ...] = (7, 14, 30)
    include_rolling: bool = False
    encoded_labels: tuple[str, ...] = tuple(
        name for name in DIMENSION_COLUMNS if name != "sku"
    )

    def __post_init__(self) -> None:
        _require(
            min(self.lags, default=0) >= 1, "lags must be a list of positive numbers"
        )
        _require(
            min(self.rolling_windows, default=0) >= 2,
            "rolling_windows must be at least 2",
        )
        _require(
            set(self.encoded_labels) <= set(DIMENSION_COLUMNS),
            f"encoded_labels must be among {DIMENSION_COLUMNS}",
        )


@dataclass(frozen=True)
class Forecasting:
    """Forecast horizon, prediction interval level and priors for the changepoint trend model."""

    horizon_days: int = 30
    band_level: int = 95
    changepoint_prior_scale: float = 0.05
    seasonality_prior_scale: float = 10.0

    def __post_init__(self) -> None:
        _require(7 <= self.horizon_days <= 90, "horizon_days must be from 7 to 90")
        _require(
            self.band_level in INTERVAL_LEVELS,
            f"band_level must be one of {INTERVAL_LEVELS}",
        )
        _require(
            min(self.changepoint_prior_scale, self.seasonality_prior_scale) > 0,
            "prior scales must be positive",
        )


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted regression trees.

    Training stops at ``max_trees``, or early if the holdout error has not improved for
    ``patience`` consecutive trees. A model with more than ``max_nodes`` nodes is too large to send
    to every task. ``leak_target`` allows features derived from a row's own units sold; this target
    leakage makes test errors overly optimistic.
    """

    max_trees: int = 1000
    max_depth: int = 6
    learning_rate: float = 0.1
    row_share: float = 0.8
    input_share: float = 0.8
    seed: int = 42
    min_leaf_rows: int = 20
    patience: int = 50
    max_nodes: int = 600_000
    leak_target: bool = False

    def __post_init__(self) -> None:
        counts = (self.max_trees, self.max_nodes, self.min_leaf_rows, self.patience)
        rates = (self.learning_rate, self.row_share, self.input_share)
        _require(
            min(counts) >= 1, "limits, min_leaf_rows and patience must be at least 1"
        )
        _require(1 <= self.max_depth <= 30, "max_depth must be from 1 to 30")
        _require(
            all(0 < rate <= 1 for rate in rates), "rates and shares must be in (0, 1]"
        )


@dataclass(frozen=True)
class Retrieval:
    """Settings for top-k document retrieval and text embeddings.

    ``stored_dimensions`` is the size of the precomputed document and question embeddings. Stores
    built by this library use the sentence embedding model in the ``sentence_model`` directory or,
    if it is unset, term weights hashed into ``hashed_dimensions`` features.

    The approximate nearest-neighbour index has ``cells_per_root * sqrt(n_documents)`` cells, with
    centroids trained on ``training_documents_per_cell`` documents per cell. The number of cells
    to probe is tuned on a sample of ``tuning_questions`` questions to reach the target ``recall``.
    """

    top_k: int = 10
    stored_dimensions: int = 64
    hashed_dimensions: int = 1024
    sentence_model: str | None = None
    cells_per_root: float = 2.0
    training_documents_per_cell: int = 100
    tuning_questions: int = 256
    recall: float = 0.95

    def __post_init__(self) -> None:
        _require(
            min(self.top_k, self.stored_dimensions, self.hashed_dimensions) >= 1,
            "top_k and dimensions must be at least 1",
        )
        sizes = (
            self.cells_per_root,
            self.training_documents_per_cell,
            self.tuning_questions,
        )
        _require(min(sizes) > 0, "the sizes of the cell index must be positive")
        _require(0 < self.recall <= 1, "recall must be in (0, 1]")


@dataclass(frozen=True)
class Answering:
    """Chat-completions endpoint, concurrency and retry settings for answer generation.

    The API key is read on the executors from the environment variable named by ``key_variable``,
    so it never appears in a settings file, query plan or log. Answers are committed roughly every
    ``questions_per_commit`` questions, which limits the requests repeated after a failure.
    """

    url: str | None = None
    model: str | None = None
    key_variable: str | None = None
    temperature: float = 0.2
    max_tokens: int = 900
    timeout_seconds: float = 30.0
    concurrency: int = 8
    attempts: int = 5
    pause_seconds: float = 1.0
    questions_per_commit: int = 500

    def __post_init__(self) -> None:
        _require(
            min(
                self.max_tokens,
                self.concurrency,
                self.attempts,
                self.questions_per_commit,
            )
            >= 1,
            "max_tokens, concurrency, attempts and questions_per_commit must be at least 1",
        )


@dataclass(frozen=True)
class Settings:
    """Top-level settings. Each field maps to a table in the TOML file."""

    paths: Paths = Paths()
    periods: Periods = Periods()
    cleaning: Cleaning = Cleaning()
    features: Features = Features()
    forecasting: Forecasting = Forecasting()
    boosting: Boosting = Boosting()
    retrieval: Retrieval = Retrieval()
    answering: Answering = Answering()


DEFAULT_SETTINGS = Settings()


def load_settings(path: str) -> Settings:
    """Load and validate settings from a TOML file, using defaults for omitted keys."""
    try:
        with open(path, "rb") as file:
            values = tomllib.load(file)
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"cannot read settings from {path}: {error}") from error
    return _coerce_setting(values, Settings, "settings")


def _coerce_setting(value: Any, expected_type: Any, key_path: str) -> Any:
    """Convert ``value`` to ``expected_type``, or raise a ``SettingsError`` naming the setting."""
    if isinstance(expected_type, UnionType):
        expected_type = get_args(expected_type)[0]
    if is_dataclass(expected_type):
        _require(isinstance(value, Mapping), f"{key_path} must be a table")
        field_types = get_type_hints(expected_type)
        unknown_keys = sorted(set(value) - set(field_types))
        _require(
            not unknown_keys, f"unknown names in {key_path}: {', '.join(unknown_keys)}"
        )
        return expected_type(
            **{
                key: _coerce_setting(value[key], field_types[key], f"{key_path}.{key}")
                for key in value
            }
        )
    if get_origin(expected_type) is tuple:
        _require(isinstance(value, list), f"{key_path} must be a list")
        return tuple(
            _coerce_setting(item, get_args(expected_type)[0], key_path)
            for item in value
        )
    if expected_type is float and type(value) is int:
        return float(value)
    _require(
        type(value) is expected_type,
        f"{key_path} must be of type {expected_type.__name__}, not {value!r}",
    )
    return value
