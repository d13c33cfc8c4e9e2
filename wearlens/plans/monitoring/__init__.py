"""Jobs that monitor production models: drift, fairness, human oversight and retraining."""
