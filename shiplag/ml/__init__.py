"""Feature preprocessing, training, model selection and scoring."""
