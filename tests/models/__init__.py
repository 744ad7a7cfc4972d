"""Plain Python versions of the plans, which work row by row and share no code with them."""

from tests.models import changes, documents, files, messages, tables
from tests.models.support import MODELS

__all__ = ["MODELS", "changes", "documents", "files", "messages", "tables"]
