-- An updated profile is the profile of a full build.
{build_summary}
