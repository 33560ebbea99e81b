"""Reports on enrollment, ineligibility reasons and patient reachability."""
