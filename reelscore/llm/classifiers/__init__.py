"""Language, quality and toxicity classifiers trained on labelled documents."""
