"""Core transformations from landed responses, files and pages to the published reports."""
