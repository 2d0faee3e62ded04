"""Jobs over a concrete model: the hospital example spec and the runnable jobs built on it."""
