"""MLlib models for mortality, readmission, length of stay and lab profiles."""
