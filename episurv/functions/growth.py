"""Logistic growth curves and epidemiological metrics derived from growth rates."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F

from episurv.functions.numeric import finite


@dataclass(frozen=True)
class LogisticComponent:
    """One term of a logistic mixture. ``sign`` is 1 for growth or -1 for decline, and ``delay`` is the lag in days."""

    sign: int
    delay: float = 0.0


def logistic(day: Column, initial_share: Column, rate: Column) -> Column:
    """Evaluate a logistic curve at ``day``, given its ``initial_share`` on day 0 and its growth ``rate``."""
    odds_against = F.try_divide(F.lit(1.0), initial_share) - 1
    return F.try_divide(F.lit(1.0), 1 + odds_against * F.exp(-rate * day))


def logistic_mixture(
    day: Column, params: Column, components: Sequence[LogisticComponent]
) -> Column:
    """Sum the logistic components; null where undefined. ``params`` holds each component's initial share and rate."""
    terms = [
        component.sign
        * logistic(day - component.delay, params[2 * i], params[2 * i + 1])
        for i, component in enumerate(components)
    ]
    return finite(sum(terms[1:], terms[0]))


def mixture_gradient(
    day: Column, params: Column, components: Sequence[LogisticComponent]
) -> list[Column]:
    """Return the gradient of ``logistic_mixture`` with respect to each component's initial log odds and rate."""
    gradient = []
    for i, component in enumerate(components):
        share = params[2 * i]
        rate = params[2 * i + 1]
        shifted_day = day - component.delay
        log_odds = F.log(share) - F.log1p(-share) + rate * shifted_day
        derivative = component.sign / (2 + 2 * F.cosh(log_odds))
        gradient += [derivative, derivative * shifted_day]
    return gradient


def mixture_stderr(gradient: Sequence[Column], covariance_factor: Column) -> Column:
    """Compute the delta-method standard error of a fitted mixture from its ``mixture_gradient``.

    ``covariance_factor`` holds the upper triangle of R in row-major order, where R'R is the covariance of the log odds
    and rates. The standard error is the norm of R times the gradient, and is invariant to reparametrisation.
    """
    entries = (covariance_factor[i] for i in count())
    products = [
        sum(next(entries) * derivative for derivative in gradient[row:])
        for row in range(len(gradient))
    ]
    return finite(F.sqrt(sum(product**2 for product in products)))


def doubling_time(rate: Column) -> Column:
    """Return the days for the odds to double at a daily growth rate; negative for a decline, null for a zero rate."""
    return F.try_divide(F.lit(math.log(2)), rate)


def transmission_increase(rate: Column, serial_interval: float) -> Column:
    """Return the transmission advantage per generation, given the serial interval in days."""
    return rate * serial_interval
