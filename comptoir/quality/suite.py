"""The warehouse's default check suite and helpers for defining additional checks."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from importlib.resources import files

from comptoir.quality.checks import Check


def build_checks(
    config: Mapping[str, Mapping[str, list | Mapping]],
) -> tuple[Check, ...]:
    """Build checks from a mapping of model to check type to columns, structured like ``suite.toml``."""
    checks = []
    for model, targets_by_kind in config.items():
        for kind, targets in targets_by_kind.items():
            rules = targets if isinstance(targets, Mapping) else dict.fromkeys(targets)
            for target, rule in rules.items():
                checks.append(
                    Check(
                        model,
                        kind,
                        target,
                        tuple(rule) if isinstance(rule, list) else rule,
                    )
                )
    return tuple(checks)


def parse_suite(text: str) -> tuple[Check, ...]:
    """Parse checks from TOML text in the ``suite.toml`` format."""
    return build_checks(tomllib.loads(text))


DEFAULT_SUITE = parse_suite(
    files(__package__).joinpath("suite.toml").read_text(encoding="utf-8")
)


def get_default_rule(model: str, label: str) -> tuple | str | None:
    """Return the accepted values or SQL condition of a check in the default suite."""
    return next(
        check.rule
        for check in DEFAULT_SUITE
        if (check.model, check.label) == (model, label)
    )
