"""The standard normal quantile as a column expression, which Spark does not provide."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# (numerator, denominator) coefficients of Wichura's three rational approximations, highest power
# first (Algorithm AS 241, Applied Statistics 37, 1988). They are accurate to about 16 digits.
_CENTRAL_COEFFICIENTS = (
    (2509.0809287301227, 5226.495278852854),
    (33430.57558358813, 28729.085735721943),
    (67265.7709270087, 39307.89580009271),
    (45921.95393154987, 21213.794301586597),
    (13731.69376550946, 5394.196021424751),
    (1971.5909503065513, 687.1870074920579),
    (133.14166789178438, 42.31333070160091),
    (3.3871328727963665, 1.0),
)
_TAIL_COEFFICIENTS = (
    (0.0007745450142783414, 1.0507500716444169e-09),
    (0.022723844989269184, 0.0005475938084995345),
    (0.2417807251774506, 0.015198666563616457),
    (1.2704582524523684, 0.14810397642748008),
    (3.6478483247632045, 0.6897673349851),
    (5.769497221460691, 1.6763848301838038),
    (4.630337846156546, 2.053191626637759),
    (1.4234371107496835, 1.0),
)
_FAR_TAIL_COEFFICIENTS = (
    (2.0103343992922881e-07, 2.0442631033899397e-15),
    (2.7115555687434876e-05, 1.421511758316446e-07),
    (0.0012426609473880784, 1.8463183175100548e-05),
    (0.026532189526576124, 0.0007868691311456133),
    (0.29656057182850487, 0.014875361290850615),
    (1.7848265399172913, 0.1369298809227358),
    (5.463784911164114, 0.599832206555888),
    (6.657904643501103, 1.0),
)


def _evaluate_rational(
    x: Column, coefficients: Sequence[tuple[float, float]]
) -> Column:
    numerator, denominator = coefficients[0]
    for num_coeff, denom_coeff in coefficients[1:]:
        numerator = x * numerator + num_coeff
        denominator = x * denominator + denom_coeff
    return numerator / denominator


def normal_quantile(probability: Column) -> Column:
    """Return the standard normal inverse CDF at ``probability``, or null outside (0, 1)."""
    offset = probability - 0.5
    tail_arg = F.sqrt(-F.log(F.least(probability, 1 - probability)))
    return (
        F.when(
            F.abs(offset) <= 0.425,
            offset
            * _evaluate_rational(0.180625 - offset * offset, _CENTRAL_COEFFICIENTS),
        )
        .when(
            tail_arg <= 5,
            F.signum(offset) * _evaluate_rational(tail_arg - 1.6, _TAIL_COEFFICIENTS),
        )
        .otherwise(
            F.signum(offset) * _evaluate_rational(tail_arg - 5, _FAR_TAIL_COEFFICIENTS)
        )
    )
