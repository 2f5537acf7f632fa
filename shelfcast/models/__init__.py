"""MLlib models: fitting, scoring, evaluating, saving and loading."""
