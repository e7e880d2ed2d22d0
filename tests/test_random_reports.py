"""Compare randomly generated reports with a brute-force reference that scans all rows per cell."""

import random
from typing import NamedTuple

import pytest

from tallyhouse.model import open_model
from tallyhouse.model.measures import ACTUAL
from tallyhouse.operators.measures import Line, Term
from tallyhouse.operators.report import Figure, evaluate_figures
from tallyhouse.operators.scopes import Condition, Scope, equals, is_not
from tests.comparison import collect_as_dict
from tests.extracts import make_posting, write_extracts

# One attribute each from the fact table, a fixed-size dimension and the two growing dimensions.
ATTRIBUTES = ("supplier_sk", "account_no", "cost_centre_flag_ext", "start_period")
VALUES = (None, 0, 1, 2)


class FilterRule(NamedTuple):
    """Matches rows where any attribute equals ``value`` or, if ``negated``, differs from it."""

    attributes: tuple[str, ...]
    value: int
    negated: bool

    def condition(self) -> Condition:
        predicates = [
            (is_not if self.negated else equals)(name, self.value)
            for name in self.attributes
        ]
        return predicates[0] | predicates[1] if len(predicates) > 1 else predicates[0]

    def holds(self, row) -> bool:
        return any(
            ((row[name] or 0) == self.value) != self.negated for name in self.attributes
        )


class AxisMember(NamedTuple):
    """A report cell's grouping value on one axis."""

    attributes: tuple[str]
    value: int | None

    def holds(self, row) -> bool:
        return row[self.attributes[0]] == self.value


@pytest.fixture(scope="module")
def ledger(tmp_path_factory):
    """Return the source path and its denormalised postings. Key 9 has no matching dimension row."""
    rng = random.Random(8)
    postings, rows = [], []
    for _ in range(60):
        supplier = rng.choice(VALUES)
        amount = rng.choice([None, -5, 7, 100])
        keys = [rng.choice([None, 9, 0, 1, 2, 2, 3, 3]) for _ in range(3)]
        foreign_keys = dict(zip(("account_sk", "cost_centre_sk", "project_sk"), keys))
        postings.append(
            make_posting("2024-01-01", amount, supplier_sk=supplier, **foreign_keys)
        )
        attributes = [supplier, *map(dict(enumerate(VALUES)).get, keys)]
        rows.append(dict(zip(ATTRIBUTES, attributes), actual=amount))
    source = write_extracts(
        tmp_path_factory.mktemp("in"),
        postings=postings,
        accounts=[
            {"account_sk": key, "account_no": value} for key, value in enumerate(VALUES)
        ],
        cost_centres=[
            {"cost_centre_sk": key, "flag_ext": value}
            for key, value in enumerate(VALUES)
        ],
        projects=[
            {"project_sk": key, "start_period": value}
            for key, value in enumerate(VALUES)
        ],
    )
    return source, rows


def generate_random_rules(rng):
    return [
        FilterRule(
            tuple(rng.sample(ATTRIBUTES, rng.choice([1, 1, 2]))),
            rng.randrange(3),
            rng.random() < 0.6,
        )
        for _ in range(rng.randint(0, 2))
    ]


def build_scope(rules):
    return Scope(*(rule.condition() for rule in rules))


def sum_or_none(values):
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values) if non_null_values else None


def compute_expected_figure(filter_context, lines, rows):
    """Evaluate a figure recursively; each term's rules replace outer rules on the same attributes."""
    if not lines:
        return sum_or_none(
            row["actual"]
            for row in rows
            if all(rule.holds(row) for rule in filter_context)
        )
    term_values = []
    for sign, rules in lines[0]:
        overridden_attributes = {name for rule in rules for name in rule.attributes}
        inherited_rules = [
            rule
            for rule in filter_context
            if overridden_attributes.isdisjoint(rule.attributes)
        ]
        value = compute_expected_figure(inherited_rules + rules, lines[1:], rows)
        term_values.append(value and sign * value)
    return sum_or_none(term_values)


@pytest.mark.parametrize("seed", range(8))
def test_random_report_matches_reference(spark, configure, ledger, seed):
    if seed % 2:
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    source, rows = ledger
    rng = random.Random(seed)
    axes = rng.sample(ATTRIBUTES, 2)
    split = rng.randint(0, 1)
    group_by = axes[:split]
    rollup = axes[split:]
    filters = generate_random_rules(rng)
    lines_by_figure = {
        f"figure{depth}": [
            [(sign, generate_random_rules(rng)) for sign in (1, -1)]
            for _ in range(depth)
        ]
        for depth in range(3)
    }

    expected = {}
    for row in (row for row in rows if all(rule.holds(row) for rule in filters)):
        for depth in range(len(rollup) + 1):
            cell_filters = [
                AxisMember((axis,), row[axis]) for axis in group_by + rollup[:depth]
            ]
            rollup_keys = [
                row[level] if level in rollup[:depth] else None for level in rollup
            ]
            values = tuple(
                compute_expected_figure(filters + cell_filters, lines, rows)
                for lines in lines_by_figure.values()
            )
            expected[*(row[axis] for axis in group_by), depth, *rollup_keys] = values

    def build_line(terms):
        return Line(
            "", tuple(Term(build_scope(rules), sign=sign) for sign, rules in terms)
        )

    figures = {
        name: Figure(ACTUAL, [*map(build_line, lines)])
        for name, lines in lines_by_figure.items()
    }
    star = open_model(spark, source).star_for(ACTUAL)
    assert (
        collect_as_dict(
            evaluate_figures(
                star, figures, group_by, build_scope(filters), rollup=rollup
            ),
            keys=3,
        )
        == expected
    )
