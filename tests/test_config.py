"""Tests for loading and validating settings files."""

from datetime import date
from pathlib import Path

import pytest

from tillcast.config import (
    DEFAULT_SETTINGS,
    Periods,
    Settings,
    band_deviations,
    load_settings,
)
from tillcast.errors import SettingsError


def load_settings_from_text(tmp_path: Path, text: str) -> Settings:
    (tmp_path / "settings.toml").write_text(text)
    return load_settings(str(tmp_path / "settings.toml"))


def test_settings_file_overrides_only_specified_keys(tmp_path):
    settings = load_settings_from_text(
        tmp_path, "[periods]\ntrain_end = 2023-05-31\n[cleaning]\noutlier_factor = 2"
    )
    assert settings.periods.train == (date(2022, 1, 1), date(2023, 5, 31))
    assert settings.cleaning.outlier_factor == 2.0
    assert settings.boosting == DEFAULT_SETTINGS.boosting


def test_example_file_matches_defaults():
    example = load_settings(str(Path(__file__).parents[1] / "settings.example.toml"))
    assert example == Settings(paths=example.paths)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[cleening]", "unknown names in settings: cleening"),
        (
            "[periods]\ntrain_end = '2023-06-30'",
            "settings.periods.train_end must be of type date",
        ),
        ("[periods]\ntrain_end = 2025-06-30", "in order"),
        ("[features]\nlags = [0]", "positive"),
        ("[features]\nlags = 7", "must be a list"),
        ("[cleaning]\nexempt = ['colour']", "exempt"),
        ("[forecasting]\nhorizon_days = 91", "7 to 90"),
        ("[forecasting]\nband_level = 99", "band_level"),
        ("[boosting]\nrow_share = 1.5", "shares"),
        ("no toml", "cannot read"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(tmp_path, text, complaint):
    with pytest.raises(SettingsError, match=complaint):
        load_settings_from_text(tmp_path, text)


def test_validation_period_covers_last_months_of_training():
    assert Periods().validation == (date(2023, 3, 31), date(2023, 6, 30))
    assert Periods(train_end=date(2023, 5, 31)).validation_start == date(2023, 3, 1)


def test_band_levels_map_to_normal_quantiles():
    assert band_deviations(95) == 1.959964
    assert band_deviations(80) == 1.281552
