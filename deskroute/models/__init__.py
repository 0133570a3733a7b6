"""Fitted vocabularies and classifiers that can be saved, loaded and applied."""
