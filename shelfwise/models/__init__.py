"""Models that are trained on reviews and can be applied to unseen reviews."""

# Effectively disables the iteration limit, so a solver stops only when it reaches its convergence tolerance.
UNLIMITED_ITERATIONS = 2**31 - 1
