"""The staging layer: one renamed, typed and cleaned view per source, at the source's grain."""

from tillworks.staging.views import Staging

__all__ = ["Staging"]
