-- Last path segment of each member.
SELECT DISTINCT fetch_id, ordinal, member, string_split(member, '/')[-1] AS base FROM archive_members
