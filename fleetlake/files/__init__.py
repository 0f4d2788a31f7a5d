"""Object store file lifecycle: backlogs, date partitions, samples and storage usage."""
