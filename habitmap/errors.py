"""Exceptions raised by habitmap jobs."""


class HabitmapError(Exception):
    """Base class for all habitmap exceptions."""


class SharedFolderError(HabitmapError):
    """No shared directory accessible to all cluster nodes is configured."""


class SchemaError(HabitmapError):
    """A required column is missing or has the wrong type."""


class BadInputError(HabitmapError):
    """Strict mode found an invalid line or cell that would otherwise have been quarantined."""


class MissingValuesError(HabitmapError):
    """Strict mode found null, NaN or infinite feature values."""


class SizeLimitError(HabitmapError):
    """Data that every task must hold in memory, such as a set of centres, exceeds the size limit."""


class NoProfileError(HabitmapError):
    """There is no usable profile to score against or to update."""


class FitError(HabitmapError):
    """A model cannot be fitted to the input rows."""


class EmptyInputError(FitError):
    """The input has no valid rows."""


class NoVarianceError(FitError):
    """All valid rows are identical, so principal components cannot be computed."""


class TooFewPointsError(FitError):
    """There are fewer distinct points than clusters."""


class NoClusteringError(FitError):
    """No candidate number of clusters gives a positive silhouette score."""


class ConvergenceError(FitError):
    """An iterative fit did not converge within its iteration limit."""
