"""Jobs composed from the operators: feature building, scoring, training and
evaluation, and one named query per reported result."""
