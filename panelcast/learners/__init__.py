"""Training algorithms. Each aggregates over distributed rows and collects only fixed-size summaries to the driver."""


class ConvergenceError(ArithmeticError):
    """Raised when a solver reaches its iteration limit without meeting its convergence criterion."""
