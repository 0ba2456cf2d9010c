"""Custom exceptions raised by the library."""


class LoanloomError(Exception):
    """Base class for library errors. Messages are user-facing."""


class SchemaError(LoanloomError):
    """A required column is missing or has an unsupported type."""


class VocabularyError(LoanloomError):
    """The categorical values cannot be encoded as feature columns."""


class TrainingError(LoanloomError):
    """A model cannot be fitted with the given data or settings."""


class StorageError(LoanloomError):
    """A stored table, a saved model or the scratch directory is missing or incomplete."""
