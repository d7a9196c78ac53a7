SELECT day FROM spine
