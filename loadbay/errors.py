"""Exception types that callers can catch individually."""


class LoadError(Exception):
    """Base class for loadbay exceptions."""


class InvalidRequestError(LoadError, ValueError):
    """An option or table name is invalid. Raised before anything is written."""


class TargetExistsError(LoadError):
    """The target already exists and the save mode does not allow writing to it."""

    def __init__(self, target: str):
        super().__init__(
            f"{target} already exists; choose mode 'overwrite', 'append' or 'ignore' to load into it"
        )
        self.target = target


class MissingConnectorError(LoadError):
    """The connector for the requested table format is not on Spark's classpath."""


class PendingRewriteError(LoadError):
    """A merge or compaction of the table was interrupted and must be completed first."""
