"""Main text extraction from web pages using a graphical model over their DOM trees."""

from fleetbeat.llm.extraction.main_text import extract_main_text, fit_content_model
from fleetbeat.llm.extraction.training_pages import (
    landmark_labelled_pages,
    starter_pages,
)

__all__ = [
    "extract_main_text",
    "fit_content_model",
    "landmark_labelled_pages",
    "starter_pages",
]
