"""Exceptions raised when a job aborts on a failed check. The target is left unchanged."""


class TablecraftError(Exception):
    """Base class for all tablecraft errors."""


class SettingError(TablecraftError, ValueError):
    """A setting is unknown, incomplete or conflicts with another."""


class RelationError(TablecraftError):
    """A relation is missing, already exists or is of the wrong kind."""


class SchemaMismatchError(TablecraftError):
    """The source schema is incompatible with the target schema."""


class DuplicateKeyError(TablecraftError):
    """Multiple source rows map to the same target row."""


class TransferError(TablecraftError):
    """An external database did not receive exactly the rows that were sent."""


class OutOfOrderLoadError(TablecraftError):
    """A load predates loads already applied to the table and cannot be backfilled."""
