"""Evaluate SPDX license expressions like ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Permissiveness score of each license family, from 0 (no reuse allowed) to 1. Identifiers are
# mapped to a family by longest prefix match.
PERMISSIVENESS = {
    "public-domain": 1.0,
    "cc0": 1.0,
    "unlicense": 1.0,
    "0bsd": 1.0,
    "mit": 0.9,
    "bsd": 0.9,
    "isc": 0.9,
    "zlib": 0.9,
    "apache": 0.9,
    "bsl": 0.9,
    "cc-by": 0.8,
    "mpl": 0.7,
    "epl": 0.7,
    "lgpl": 0.7,
    "cc-by-sa": 0.6,
    "gfdl": 0.6,
    "odbl": 0.6,
    "gpl": 0.6,
    "agpl": 0.55,
    "cc-by-nd": 0.3,
    "cc-by-nc": 0.2,
    "cc-by-nc-sa": 0.2,
    "cc-by-nc-nd": 0.1,
    "reserved": 0.0,
}
UNKNOWN_PERMISSIVENESS = 0.5
EXCEPTION_BONUS = 0.1

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_IDENTIFIER_PRECEDENCE = 4
_TOKEN_PATTERN = re.compile(r"[()]|[^\s()]+")


class MalformedExpressionError(ValueError):
    """Raised for unbalanced parentheses or a misplaced operator or license identifier."""


class LicenseTerms(NamedTuple):
    """An evaluated expression, normalised to lowercase identifiers and minimal parentheses."""

    expression: str
    freedom: float
    families: frozenset[str]
    precedence: int = _IDENTIFIER_PRECEDENCE


def evaluate_expression(expression: str) -> LicenseTerms:
    """Parse an SPDX expression and score its permissiveness.

    ``OR`` takes the higher score, ``AND`` takes the lower, and ``WITH`` adds ``EXCEPTION_BONUS``.
    """
    stack: list[LicenseTerms] = []
    for token in _to_postfix(_TOKEN_PATTERN.findall(expression.lower())):
        if token in _PRECEDENCE:
            right = stack.pop()
            stack.append(_apply_operator(token, stack.pop(), right))
        else:
            family = get_license_family(token)
            stack.append(
                LicenseTerms(
                    token,
                    PERMISSIVENESS.get(family, UNKNOWN_PERMISSIVENESS),
                    frozenset([family]),
                )
            )
    return stack.pop()


def get_license_family(identifier: str) -> str:
    """Return the license family, e.g. ``gpl`` for ``gpl-3.0-or-later``, or ``other`` if unknown."""
    name = identifier.rstrip("+") + "-"
    return max(
        (f for f in PERMISSIVENESS if name.startswith(f + "-")),
        key=len,
        default="other",
    )


def _to_postfix(tokens: Iterable[str]) -> Iterator[str]:
    """Convert infix to postfix with the shunting-yard algorithm. Operators are left-associative."""
    operator_stack: list[str] = []
    expects_operand = True
    for token in tokens:
        if expects_operand == (token == ")" or token in _PRECEDENCE):
            raise MalformedExpressionError(f"unexpected {token!r}")
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                yield operator_stack.pop()
            if not operator_stack:
                raise MalformedExpressionError("unopened parenthesis")
            operator_stack.pop()
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
        else:
            yield token
        expects_operand = token == "(" or token in _PRECEDENCE
    if expects_operand or "(" in operator_stack:
        raise MalformedExpressionError("unfinished expression")
    yield from reversed(operator_stack)


def _apply_operator(
    operator: str, left: LicenseTerms, right: LicenseTerms
) -> LicenseTerms:
    precedence = _PRECEDENCE[operator]
    expression = f" {operator.upper()} ".join(
        (
            f"({operand.expression})"
            if operand.precedence < precedence
            else operand.expression
        )
        for operand in (left, right)
    )
    if operator != "with":
        permissiveness = (max if operator == "or" else min)(left.freedom, right.freedom)
        return LicenseTerms(
            expression, permissiveness, left.families | right.families, precedence
        )
    if min(left.precedence, right.precedence) < _IDENTIFIER_PRECEDENCE:
        raise MalformedExpressionError("WITH joins one licence and one exception")
    adjusted_permissiveness = min(1.0, round(left.freedom + EXCEPTION_BONUS, 2))
    return LicenseTerms(expression, adjusted_permissiveness, left.families, precedence)
